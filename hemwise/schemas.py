"""Input table schemas and measurement column names.

Measurements are in centimetres and 0 means "not measured". A width, side or section is measured
flat and is half the girth; a round, peripheral or circumference is the full girth.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GENDERS = ("male", "female")
VERDICTS = ("small", "fit", "large")
T_SHIRTS = "티셔츠"
CM_PER_INCH = 2.54

BODY_MEASURES = ("shoulder", "chest", "waist", "hip", "thigh")
GARMENT_MEASURES = ("shoulder", "chest", "waist", "pelvis", "hip", "thigh")
LIMB_MEASURES = ("arm", "leg", "calf")
USER_MEASURES = tuple(f"{measure}_m" for measure in BODY_MEASURES)
FEED_MEASURES = (
    "shoulder_width",
    "chest_width",
    "chest_round",
    "waist_width",
    "waist_round",
    "pelvis_round",
    "hip_width",
    "hip_round",
    "thigh_width",
    "thigh_round",
)
CRAWL_MEASURES = (
    "shoulder_width",
    "breast_side",
    "breast_peripheral",
    "waist_section",
    "waist_circumference",
    "hip_section",
    "hip_circumference",
    "thigh_section",
    "thigh_circumference",
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_CM, _TIME = DoubleType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


GARMENT_FEED = _build_schema(
    listing_id=_ID,
    product_id=_ID,
    product_name=_TEXT,
    gender=_TEXT,
    category=_TEXT,
    size_label=_TEXT,
    brand=_TEXT,
    color=_TEXT,
    **dict.fromkeys(FEED_MEASURES, _TEXT),
    fetched_at=_TIME,
)
RAW_GARMENTS = _build_schema(
    line_id=_ID,
    product_key=_ID,
    brand=_TEXT,
    category=_TEXT,
    title=_TEXT,
    gender=_TEXT,
    size_label=_TEXT,
    material=_TEXT,
    **dict.fromkeys(CRAWL_MEASURES, _CM),
    crawled_at=_TIME,
)
SIZE_CHARTS = _build_schema(
    chart_id=_ID,
    brand=_TEXT,
    gender=_TEXT,
    size_labels=_TEXT,
    title=_TEXT,
    category=_TEXT,
    size_detail=_TEXT,
    crawled_at=_TIME,
)
CLOTHS = _build_schema(cloth_id=_ID, color=_TEXT, cloth_info_id=_ID, cloth_size_id=_ID)
CLOTH_INFOS = _build_schema(
    cloth_info_id=_ID,
    cloth_name=_TEXT,
    cloth_gender=_TEXT,
    cloth_category=_TEXT,
    cloth_brand=_TEXT,
)
CLOTH_SIZES = _build_schema(
    cloth_size_id=_ID, size_label=_TEXT, **dict.fromkeys(FEED_MEASURES, _TEXT)
)
WEARERS = _build_schema(
    wearer_id=_ID,
    sex=_TEXT,
    top_size=_TEXT,
    bottom_size=_TEXT,
    **dict.fromkeys(GARMENT_MEASURES + LIMB_MEASURES, _CM),
)
APP_USERS = _build_schema(user_id=_ID, gender=_TEXT, age=_INT)
USER_SIZES = _build_schema(
    measure_id=_ID, user_id=_ID, **dict.fromkeys(USER_MEASURES, _CM), measured_at=_TIME
)
FIT_REQUESTS = _build_schema(
    request_id=_ID,
    user_id=_ID,
    product_id=_ID,
    bought_size=_TEXT,
    verdict=_TEXT,
    requested_at=_TIME,
)
STUDY_TITLES = _build_schema(title_id=_ID, title=_TEXT, label_id=_ID)
CATEGORY_LABELS = _build_schema(title=_TEXT, label_id=_ID)
PART = _build_schema(p_partkey=_ID, p_size=_INT)

TABLES = {
    "garment_feed": GARMENT_FEED,
    "raw_garments": RAW_GARMENTS,
    "size_charts": SIZE_CHARTS,
    "cloths": CLOTHS,
    "cloth_infos": CLOTH_INFOS,
    "cloth_sizes": CLOTH_SIZES,
    "wearers": WEARERS,
    "app_users": APP_USERS,
    "user_sizes": USER_SIZES,
    "fit_requests": FIT_REQUESTS,
    "study_titles": STUDY_TITLES,
    "category_labels": CATEGORY_LABELS,
    "part": PART,
}
