"""Business constants of the warehouse rules.

These values define results (labels, thresholds, message texts), so they are
kept together here in their natural order.
"""

# Brazilian states by macro-region; together they are the 27 valid state codes.
REGIONS = {
    "Sudeste": ["SP", "RJ", "MG", "ES"],
    "Sul": ["PR", "SC", "RS"],
    "Nordeste": ["BA", "PE", "CE", "PB", "RN", "SE", "AL", "MA", "PI"],
    "Centro-Oeste": ["GO", "MT", "MS", "DF"],
    "Norte": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
}
UNKNOWN_REGION = "Unknown"
VALID_STATES = sorted(s for states in REGIONS.values() for s in states)

# Validation messages, appended in rule order (each ends with "; ").
MSG_MISSING = "Missing {field}; "
MSG_DATE_SEQUENCE = "Invalid date sequence; "
MSG_STATE = "Invalid state code; "
MSG_INVALID = "Invalid {column}; "

# Product dimension limits: values below 0 or above this are invalid.
PRODUCT_MEASURE_LIMIT = 10_000
PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]

# Class bins, each closed on the right: (upper bound, label); above the last bound -> final label.
WEIGHT_BINS = [(500, "Light"), (2000, "Medium"), (5000, "Heavy")]
WEIGHT_TOP = "Very Heavy"
VOLUME_BINS = [(1000, "Small"), (8000, "Medium")]
VOLUME_TOP = "Large"
DESCRIPTION_BINS = [(100, "Short"), (500, "Medium")]
DESCRIPTION_TOP = "Long"

# Installment classes of the payment dimension.
INSTALLMENT_SINGLE = "Cash/Single Payment"
INSTALLMENT_SHORT = "Short Term"      # up to 6 installments, 0 included
INSTALLMENT_MEDIUM = "Medium Term"    # up to 12
INSTALLMENT_LONG = "Long Term"        # above 12, NULL included

# Southern-hemisphere seasons by month number.
SEASONS = {12: "Verão", 1: "Verão", 2: "Verão",
           3: "Outono", 4: "Outono", 5: "Outono",
           6: "Inverno", 7: "Inverno", 8: "Inverno",
           9: "Primavera", 10: "Primavera", 11: "Primavera"}

# Freight share cap applied in the sales fact.
FREIGHT_PERCENTAGE_CAP = "999.99"
EARTH_RADIUS_KM = 6371.0

# Labels of reconciled-layer processing status.
STATUS_NEW = "new"
STATUS_PROCESSED = "processed"
DEFAULT_SOURCE_SYSTEM = "olist"

# Quality report labels.
ORPHAN_ORDERS = "Orders without customers"
ORPHAN_ITEMS = "Order items without products"
NEGATIVE_MONEY = "Negative prices or freight"
INVALID_SEQUENCES = "Invalid date sequences"
COMPLETENESS_COLUMNS = {
    "orders": ["order_id", "customer_id", "order_status"],
    "customers": ["customer_id", "customer_city", "customer_state"],
    "products": ["product_id", "product_category_name"],
}

# Basket-size buckets by distinct products per order.
BASKET_ONE = "1 prodotto"
BASKET_FEW = "2-3 prodotti"
BASKET_SOME = "4-5 prodotti"
BASKET_MANY = "6+ prodotti"

# Day kinds of the weekend comparison.
DAY_WEEKEND = "Weekend"
DAY_WEEKDAY = "Giorni Feriali"
