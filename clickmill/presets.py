"""Column presets for each feature family. Operators take these lists as arguments."""

# The log runs from the 27th of a 31-day month to the 3rd of the next: periods 27 to 34.
FIRST_PERIOD = 27
LAST_PERIOD = 34
MONTH_DAYS = 31

# Minimum number of impressions a tag must occur in to be included in the vocabulary.
MIN_TAG_ROWS = 20

# Columns whose nulls are filled in the dense matrix.
DENSE_FILL_COLUMNS = ("make", "model", "osv", "f_channel", "app_cate_id", "app_id")

# Log columns excluded from the dense models' input.
DENSE_EXCLUDED_COLUMNS = (
    "instance_id",
    "time",
    "user_tags",
    "creative_is_js",
    "creative_is_voicead",
    "app_paid",
)

# Categorical columns that are label-encoded in ascending order of value.
SORTED_CODE_COLUMNS = (
    "city",
    "province",
    "make",
    "model",
    "osv",
    "os_name",
    "adid",
    "advert_id",
    "orderid",
    "advert_industry_inner",
    "campaign_id",
    "creative_id",
    "app_cate_id",
    "app_id",
    "inner_slot_id",
    "advert_name",
    "f_channel",
    "creative_tp_dnf",
)

# Keys for historical CTR features; the dense matrix excludes the two derived keys.
RATE_KEYS = (
    "advert_id",
    "advert_industry_inner_1",
    "advert_industry_inner",
    "advert_name",
    "campaign_id",
    "creative_height",
    "creative_tp_dnf",
    "creative_width",
    "province",
    "f_channel",
    "area",
)
DENSE_RATE_KEYS = tuple(
    key for key in RATE_KEYS if key not in ("advert_industry_inner_1", "area")
)

# Categorical columns for the ad, the publisher app and the user context, in feature index order.
AD_CATEGORIES = (
    "adid",
    "advert_id",
    "orderid",
    "advert_industry_inner_1",
    "advert_industry_inner",
    "advert_name",
    "campaign_id",
    "creative_id",
    "creative_type",
    "creative_tp_dnf",
    "creative_has_deeplink",
    "creative_is_jump",
)
MEDIA_CATEGORIES = ("app_cate_id", "f_channel", "app_id", "inner_slot_id")
CONTEXT_CATEGORIES = (
    "city",
    "carrier",
    "province",
    "nnt",
    "devtype",
    "osv",
    "os",
    "make",
    "model",
)
CATEGORIES = AD_CATEGORIES + MEDIA_CATEGORIES + CONTEXT_CATEGORIES
RAW_CATEGORIES = tuple(
    name
    for name in CATEGORIES
    if name
    not in ("advert_industry_inner_1", "creative_has_deeplink", "creative_is_jump")
)

# Numeric features of the sparse matrix, in feature index order.
NUMERIC_FEATURES = (
    "creative_width",
    "creative_height",
    "hour",
    "area",
    "period",
    "area_rate",
)

# Column groups with low combined cardinality, mostly due to functional dependencies.
RELATED_COLUMNS = (
    (*AD_CATEGORIES, "creative_width", "creative_height", "area"),
    MEDIA_CATEGORIES,
    ("city", "province"),
    ("make", "model"),
    ("os", "os_name", "osv", "devtype"),
    ("carrier", "nnt", "hour", "period"),
)

# Keys for frequency features, counted individually and in pairs.
COUNT_KEYS = ("adid", "advert_id", "campaign_id", "creative_id", "os", "carrier")

# (grouping column, value column) pairs for ratio and distinct-count features.
NESTED_PAIRS = (
    ("adid", "inner_slot_id"),
    ("inner_slot_id", "adid"),
    ("advert_id", "app_id"),
    ("app_id", "advert_id"),
    ("campaign_id", "creative_id"),
    ("adid", "model"),
)

# Pairs whose training frequency is estimated with a count-min sketch.
SKETCHED_PAIRS = (("adid", "inner_slot_id"), ("adid", "app_id"), ("adid", "model"))

# Feature crosses within the media, ad and campaign columns.
FEATURE_CROSSES = {
    "app_collect1": ("app_cate_id", "app_id"),
    "app_collect2": ("app_cate_id", "inner_slot_id"),
    "app_collect3": ("app_id", "inner_slot_id"),
    "advert_collect1": ("adid", "advert_id"),
    "advert_collect2": ("adid", "orderid"),
    "advert_collect3": ("advert_id", "orderid"),
    "campaign_collect": ("campaign_id", "creative_id"),
}
