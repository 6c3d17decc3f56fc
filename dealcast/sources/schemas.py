"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    return StructType(
        [*(base or ()), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


AD = _build_schema(
    item_id=StringType(),
    user_id=StringType(),
    region=StringType(),
    city=StringType(),
    parent_category_name=StringType(),
    category_name=StringType(),
    param_1=StringType(),
    param_2=StringType(),
    param_3=StringType(),
    title=StringType(),
    description=StringType(),
    price=DoubleType(),
    item_seq_number=IntegerType(),
    activation_date=DateType(),
    user_type=StringType(),
)
ACTIVE_AD = _build_schema(AD, line_no=LongType())
TEST_AD = _build_schema(AD, image=StringType(), image_top_1=DoubleType())
TRAIN_AD = _build_schema(TEST_AD, deal_probability=DoubleType())
AD_TO_SCORE = _build_schema(TEST_AD, source=StringType())
PERIOD = _build_schema(
    item_id=StringType(),
    activation_date=DateType(),
    date_from=DateType(),
    date_to=DateType(),
)

TABLES = {
    "ads_train": TRAIN_AD,
    "ads_train_active": ACTIVE_AD,
    "ads_test": TEST_AD,
    "ads_test_active": ACTIVE_AD,
    "periods_train": PERIOD,
    "periods_test": PERIOD,
    "csv_records": _build_schema(
        record_no=LongType(), feed=StringType(), csv_text=StringType()
    ),
    "base_scores": _build_schema(
        item_id=StringType(), model=StringType(), deal_probability=DoubleType()
    ),
    "search_trials": _build_schema(
        search_id=LongType(),
        scoring=StringType(),
        candidate=StringType(),
        cv_score=DoubleType(),
    ),
    "word_forms": _build_schema(
        form=StringType(), lemma=StringType(), score=DoubleType()
    ),
    "translations": _build_schema(
        phrase=StringType(), kind=StringType(), english=StringType()
    ),
    "stop_words": _build_schema(word=StringType()),
    "word_classes": _build_schema(lemma=StringType(), pos=StringType()),
    "entity_names": _build_schema(name=StringType(), kind=StringType()),
}

# Columns that jobs assume are non-null. For tables not listed here, all columns are required.
REQUIRED_COLUMNS = {name: tuple(schema.names) for name, schema in TABLES.items()} | {
    "ads_train": ("item_id", "user_id", "activation_date", "deal_probability"),
    "ads_train_active": ("item_id", "line_no"),
    "ads_test": ("item_id", "user_id", "activation_date"),
    "ads_test_active": ("item_id", "line_no"),
    "periods_train": ("item_id",),
    "periods_test": ("item_id",),
    "base_scores": ("item_id", "model"),
    "search_trials": ("search_id", "scoring", "candidate"),
}
