"""Surrogates for personal data: keyed, consistent replacements of the same kind and form.

Addresses, numbers and secrets are permuted within their own format by a keyed
cipher, so that distinct ones stay distinct. Names are made anew from syllables of
their script, with endings for the gender that the forms of address tell. All
surrogates of a corpus are checked for collisions before any text is changed.
"""

from __future__ import annotations

import re
from bisect import bisect
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.frames import stored

_TITLES = {
    "m": "Mr Mister Sir Herr Señor Sr Monsieur Signor Господин",
    "f": "Mrs Ms Miss Madam Frau Señora Sra Srta Madame Mme Mlle Signora Госпожа",
    "n": "Dr Prof Professor",
}
_GENDER = {t.casefold(): g for g, titles in _TITLES.items() for t in titles.split()}
#: Country calling codes: of one, two or three digits.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_NUMBERS = re.compile(
    r"(?P<email>[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<secret>(?:(?i:token|secret|password|passwd|(?:(?<![a-z])|api|access|secret|private|auth)key)|(?<=[a-z])Key)\b\W{1,16}(?=[\w/+-]*\d)[\w/+-]{16,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))"
    r"|(?P<ipv6>(?<![\w:.])(?=[\da-fA-F]{0,4}:[\da-fA-F:])(?=[a-fA-F:]*\d)(?:[\da-fA-F]{0,4}:){2,7}[\da-fA-F]{0,4}(?![\w:]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w))"
    rf"|(?P<phone>(?<![\w+]){_COUNTRY}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?!\w)"
    r"|(?<![\w./-])0\d{2,4}[ /]\d{6,8}(?![\w/-])"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))")
_NAMES = regex.compile(r"(?<!\w)(" + "|".join(" ".join(_TITLES.values()).split()) + r")(\.? )((?:\p{Lu}[\p{L}'’-]+)(?: \p{Lu}[\p{L}'’-]+){0,2})")
#: What comes before a full name that has no form of address.
_CUES = ("my name is", "name:", "signed by", "attn:", "dear", "regards,", "sincerely,")
_INTRODUCED = regex.compile(
    r"(?i:(?<!\w)(?:" + "|".join(_CUES) + r"))\s{1,4}((?:\p{Lu}[\p{L}'’-]+)(?: \p{Lu}[\p{L}'’-]+){1,2})(?!\w)")
#: Words that follow a greeting and are no names.
_ADDRESSED = frozenset("all and colleague colleagues customer customers editor friend friends hiring madam manager member members reader "
                       "readers resident service sir sirs student students support team the user users".split())
_POSSESSIVE = re.compile(r"(?<=\w\w)['’]s?\Z")
_HINT = re.compile(r"[\d@]")

#: Syllables and gendered endings of made-up names in each script: (onsets, vowels, endings).
_SCRIPTS = {
    "latin": ("b br c d dr f g gr h j k l m n p r s t tr v".split(), "a e i o u".split(),
              {"given-m": "n", "given-f": "na", "given-n": "l", "surname-m": "rd", "surname-f": "rd", "surname-n": "rd"}),
    "cyrillic": ("б в г д ж з к л м н п р с т ф х".split(), "а е и о у".split(),
                 {"given-m": "н", "given-f": "на", "given-n": "ль", "surname-m": "ров", "surname-f": "рова", "surname-n": "рко"}),
    "greek": ("β γ δ κ λ μ ν π ρ σ τ φ".split(), "α ε ι ο".split(),
              {"given-m": "ς", "given-f": "νη", "given-n": "ν", "surname-m": "δης", "surname-f": "δου", "surname-n": "κη"}),
}


def passes_check_digit(digits: str) -> bool:
    """Whether a number has the check digit of payment cards (Luhn)."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _check_number(iban: str) -> int:
    """The remainder that is 1 for bank accounts (IBAN) with right check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


class Surrogates:
    """Surrogates under a secret key; `salt` selects another set of them, `syllables` the length of names."""

    def __init__(self, key: str, salt: int = 0, syllables: int = 3):
        self.key, self.syllables = blake2b(f"{salt}:{key}".encode(), digest_size=32).digest(), syllables

    def _number(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self.key, digest_size=32).digest())

    def permuted(self, values: list[int], sizes: list[int], kind: str) -> list[int]:
        """A keyed one-to-one map of lists with values[k] < sizes[k]: rounds of shifts of one half by a hash of the other."""
        values = list(values)
        for turn in range(8):
            shift = self._number(kind, turn, sizes, values[1 - turn % 2 :: 2])
            for k in range(turn % 2, len(values), 2):
                shift, step = divmod(shift, sizes[k]) if shift else (self._number(kind, turn, k, sizes), 0)
                values[k] = (values[k] + step) % sizes[k]
        return values

    def _in_format(self, text: str, kind: str, alphabets: tuple[str, ...]) -> str:
        """The characters of each alphabet permuted among themselves; others stay."""
        of = {c: a for a in alphabets for c in a}
        at = [k for k, c in enumerate(text) if c in of]
        new = self.permuted([of[text[k]].index(text[k]) for k in at], [len(of[text[k]]) for k in at], kind)
        out = list(text)
        for k, v in zip(at, new, strict=True):
            out[k] = of[text[k]][v]
        return "".join(out)

    def of(self, kind: str, value: str) -> str:
        """The surrogate of a value in its normal form (see `entities`)."""
        digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
        if kind == "email":
            name, _, top = value.rpartition(".")
            return f"{self._in_format(name, kind, (digits, lower))}.{top}"
        if kind == "ip":
            return ".".join(map(str, self.permuted([int(x) for x in value.split(".")], [256] * 4, kind)))
        if kind == "ipv6":
            groups = [int(x, 16) for x in IPv6Address(value).exploded.split(":")]
            return str(IPv6Address(":".join(f"{x:x}" for x in self.permuted(groups, [1 << 16] * 8, kind))))
        if kind == "iban":
            body = self._in_format(value[4:], kind, (digits, lower.upper()))
            return f"{value[:2]}{98 - _check_number(f'{value[:2]}00{body}'):02}{body}"
        if kind == "card":
            body = self._in_format(value[:-1], kind, (digits,))
            return next(body + d for d in digits if passes_check_digit(body + d))
        if kind == "secret":
            for hexadecimal in (digits + lower[:6], digits + lower[:6].upper()):
                if set(value) <= set(hexadecimal):
                    return self._in_format(value, kind, (hexadecimal,))
            return self._in_format(value, kind, (digits, lower, lower.upper()))
        if kind in ("phone", "ssn"):
            return self._in_format(value, kind, (digits,))
        script, stem = self.stem(value)
        return stem + _SCRIPTS[script][2][kind]

    def stem(self, name: str) -> tuple[str, str]:
        """The script of a name, and the surrogate that it has as any part of a name, without the ending."""
        script = "cyrillic" if regex.search(r"\p{Cyrillic}", name) else "greek" if regex.search(r"\p{Greek}", name) else "latin"
        onsets, vowels, _ = _SCRIPTS[script]
        number, stem = self._number("name", name), ""
        for _ in range(self.syllables):
            number, a = divmod(number, len(onsets))
            number, b = divmod(number, len(vowels))
            stem += onsets[a] + vowels[b]
        return script, stem


def _like(new: str, old: str) -> str:
    """new with the capitals of old: all, the first letter, or none."""
    return new.upper() if len(old) > 1 and old.isupper() else new[:1].upper() + new[1:] if old[:1].isupper() else new


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, normal form) of the personal data in a text, in order.

    Kinds: email, ip, ipv6, phone (without the country's code or the 0 in its place), ssn (123-45-6789), card (13 to 19 digits) and iban (both with
    right check digits), secret (at least 16 characters with a digit that a name ending in token, key, secret or password
    announces), and given and surname with the gender: given-f, surname-m. Names are known by a form of address, or in full
    after words such as "my name is", "dear" and "regards,"; then all their mentions in the text count that begin with a
    capital. A name has one kind in a text: its place in the first full name and the first gender that is told. People whom
    the text never introduces so are not found, nor are names in scripts without capitals.
    """
    found = []
    if not text:
        return found
    if _HINT.search(text):
        for m in _NUMBERS.finditer(text):
            kind, (start, end) = m.lastgroup, m.span()
            value = m[0]
            if kind == "email":
                value = value.lower()
            elif kind == "secret":
                value = re.search(r"[\w/+-]+\Z", value)[0]
                start = end - len(value)
            elif kind == "phone":
                country = re.match(rf"{_COUNTRY}|0", value)  # 0 stands for the own country
                start += country.end() if country else 0
                value = re.sub(r"\D", "", text[start:end])
            elif kind == "ipv6":
                try:
                    value = str(IPv6Address(value))
                except AddressValueError:
                    continue
            elif kind == "iban":
                value = value.replace(" ", "")
                if _check_number(value) != 1:
                    continue
            elif kind in ("card", "ssn"):
                value = re.sub(r"\D", "", value)
                if kind == "card" and not passes_check_digit(value):
                    continue
            found.append((start, end, kind, value))
    taken = sorted((s, e) for s, e, *_ in found)

    def add(start: int, word: str, kind: str) -> None:
        k = bisect(taken, (start, len(text) + 1))
        if not (k and taken[k - 1][1] > start or k < len(taken) and taken[k][0] < start + len(word)):
            found.append((start, start + len(word), kind, word.lower()))
            taken.insert(k, (start, start + len(word)))

    people = []
    for m in _NAMES.finditer(text):
        words = m[3].split(" ")
        ends = next((k for k, w in enumerate(words) if w.casefold() in _GENDER or w in ("And", "Or")), len(words))  # Dear Sir Or Madam
        people.append((m.start(3), words[:ends], _GENDER[m[1].casefold()]))
    small = text.lower()
    for m in _INTRODUCED.finditer(text) if any(cue in small for cue in _CUES) else ():
        words = m[1].split(" ")
        if not any(w.lower() in _ADDRESSED or w.casefold() in _GENDER for w in words):
            people.append((m.start(1), words, "n"))
    parts, genders, mentions = {}, {}, []
    for at, words, gender in sorted(people):
        for k, word in enumerate(words):
            name = _POSSESSIVE.sub("", word)
            mentions.append((at, name))
            if len(words) > 1:
                parts.setdefault(name.lower(), "surname" if k == len(words) - 1 else "given")
            if gender != "n":
                genders.setdefault(name.lower(), gender)
            at += len(word) + 1
    names = {n.lower(): f"{parts.get(n.lower(), 'surname')}-{genders.get(n.lower(), 'n')}" for _, n in mentions}
    for at, name in mentions:
        add(at, name, names[name.lower()])
    if names:
        mention = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        for m in re.finditer(rf"(?<!\w)(?:{mention})(?!\w)", text, re.I):
            if m[0][0].isupper() and m[0].lower() in names:
                add(m.start(), m[0], names[m[0].lower()])
    return sorted(found)


def replaced(text: str | None, surrogates: Surrogates) -> tuple[str | None, int]:
    """The text with surrogates in the form of what they replace, and how many there are."""
    out, at = [], 0
    found = entities(text)
    for start, end, kind, value in found:
        old, new = text[start:end], surrogates.of(kind, value)
        if kind in ("phone", "card", "ssn"):
            digits = iter(new)
            new = re.sub(r"\d", lambda _, d=digits: next(d), old)
        elif kind == "iban":
            signs = iter(new)
            new = re.sub(r"\w", lambda _, d=signs: next(d), old)
        elif kind == "email":
            new = "".join(n.upper() if o.isupper() else n for n, o in zip(new, old, strict=True)) if len(new) == len(old) else new
        elif "-" in kind:
            new = _like(new, old)
        out += [text[at:start], new]
        at = end
    return ("".join([*out, text[at:]]) if found else text), len(found)


def corpus_surrogates(docs: DataFrame, key: str, attempts: int = 16) -> Surrogates:
    """Surrogates under which no two entities of docs (text) look the same.

    Names are compared without their endings, so that they differ whatever their gender. They get as many syllables as their number needs for a collision to be unlikely; if there is one all the same, the
    next salt is tried. Distinct entities stay in a table that Spark checks.
    """

    def collect(batches):
        for batch in batches:
            found = {("name" if "-" in kind else kind, value) for t in batch["text"].to_pylist() for _, _, kind, value in entities(t)}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sorted(found), strict=True)], ["kind", "value"])

    known = stored(docs.select("text").mapInArrow(collect, "kind string, value string").distinct(), "entities")
    names, syllables = known.where("kind = 'name'").count(), 3
    while 48**syllables < names * names:
        syllables += 1
    for salt in range(attempts):
        surrogates = Surrogates(key, salt, syllables)

        def give(batches, surrogates=surrogates):
            for batch in batches:
                new = [surrogates.stem(v)[1] if k == "name" else surrogates.of(k, v) for k, v in zip(batch["kind"].to_pylist(), batch["value"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "value", "surrogate"])

        given = known.mapInArrow(give, "kind string, value string, surrogate string")
        if given.groupBy("kind", "surrogate").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
            return surrogates
    raise ValueError(f"surrogates collide under each of {attempts} salts")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """docs with surrogates in the column text, and their number in a new column n_replaced (in place of one of that name).

    The same entity gets the same surrogate everywhere. Null and empty texts, other columns and repeated rows stay as
    they are; a column n_chars, if there is one, gets the new length.
    """
    surrogates = corpus_surrogates(docs, key)
    kept = docs.drop("n_replaced")

    def run(batches):
        for batch in batches:
            new = [replaced(t, surrogates) for t in batch["text"].to_pylist()]
            arrays = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array([t for t, _ in new], pa.string())}
            yield pa.RecordBatch.from_arrays([*arrays.values(), pa.array([n for _, n in new], pa.int64())], [*arrays, "n_replaced"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    out = kept.mapInArrow(run, f"{schema}, n_replaced long")
    if "n_chars" in kept.columns:
        length = F.length("text").cast(kept.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("n_replaced") > 0, length).otherwise(F.col("n_chars")))
    return out
