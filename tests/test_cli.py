"""Command line: a full load, then appending the same sources again adds nothing."""

import tempfile

from armazem.__main__ import main
from armazem.plans.warehouse import TableStore, Warehouse
from armazem.sources.storage import scratch_root


def test_load_then_append_same_sources(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wh = tempfile.mkdtemp(prefix="cli-", dir=scratch_root(spark).removeprefix("file:"))
    main(["load", "--sources", folder, "--warehouse", wh])
    store = TableStore.open(spark, wh)
    before = {t: store.read(t).count() for t in ["fact_sales", "dim_customer", "dim_time"]}
    main(["append", "--sources", folder, "--warehouse", wh])
    store = TableStore.open(spark, wh)
    after = {t: store.read(t).count() for t in before}
    assert before == after
    assert Warehouse(store).rdl("orders").filter("rdl_processing_status = 'new'").count() == 0
