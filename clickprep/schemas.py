"""Schemas of the input tables and the datasets derived from them.

A *slot* is an ad placement on a publisher's site. Its key is ``inventory_id`` in the raw log and
``media_script_no`` everywhere else. ``site_code`` identifies the campaign, not a site.
``stats_dttm`` is an integer date (YYYYMMDD) in fact tables and the load hour as a string
(YYYYMMDDHH) in snapshot tables.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
MONEY = DecimalType(13, 2)
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema from the given columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named columns."""
    return StructType([field for field in schema if field.name not in names])


def validate_schema(df: DataFrame, schema: StructType, dataset_name: str) -> None:
    """Raise ``ValueError`` if a column of ``schema`` is missing from ``df`` or has another type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{dataset_name} does not fit the declared schema: {'; '.join(mismatches)}"
        )


RAW_LOG = columns(
    media_id=TEXT,
    inventory_id=TEXT,
    frame_id=TEXT,
    log_type=TEXT,
    ad_type=TEXT,
    ad_product=TEXT,
    ad_campaign=TEXT,
    adver_id=TEXT,
    product_code=TEXT,
    cpoint=MONEY,
    mpoint=MONEY,
    auid=TEXT,
    remote_ip=TEXT,
    platform=TEXT,
    device=TEXT,
    browser=TEXT,
    created_date=TIMESTAMP,
    freq_log=TEXT,
    t_time=TEXT,
    kno=TEXT,
    kwrd_seq=TEXT,
    gender=TEXT,
    age=TEXT,
    os_code=TEXT,
    price=MONEY,
    frame_combi_key=TEXT,
)

# All columns up to and including the event timestamp are required.
RAW_LOG_REQUIRED = tuple(RAW_LOG.names[: RAW_LOG.names.index("created_date") + 1])

# Labeled views in both schema versions: legacy rows have a product name, current rows a random
# sampling key.
LABELED_HISTORY = columns(
    log_dttm=TIMESTAMP,
    random_sample=FLOAT,
    stats_dttm=INT,
    stats_hh=INT,
    stats_minute=INT,
    media_script_no=TEXT,
    site_code=TEXT,
    adver_id=TEXT,
    remote_ip=TEXT,
    advrts_prdt_code=TEXT,
    advrts_tp_code=TEXT,
    pltfom_tp_code=TEXT,
    pcode=TEXT,
    pname=TEXT,
    browser_code=TEXT,
    freqlog=TEXT,
    t_time=TEXT,
    kwrd_seq=TEXT,
    gender=TEXT,
    age=TEXT,
    os_code=TEXT,
    frame_combi_key=TEXT,
    click_yn=INT,
    batch_dttm=TIMESTAMP,
)
LABELED_LOG = drop_fields(LABELED_HISTORY, "pname")
LEGACY_LABELED_LOG = drop_fields(LABELED_HISTORY, "random_sample")

# Billing counters. The hour is a two-digit string in the billing system and an integer in the
# warehouse.
_STATS_FIELDS = dict(
    pltfom_tp_code=TEXT,
    advrts_prdt_code=TEXT,
    advrts_tp_code=TEXT,
    site_code=TEXT,
    media_script_no=LONG,
    itl_tp_code=TEXT,
    adver_id=TEXT,
    tot_eprs_cnt=LONG,
    par_eprs_cnt=LONG,
    click_cnt=LONG,
)
BILLING_STATS = columns(stats_dttm=INT, stats_hh=TEXT, **_STATS_FIELDS)
STORED_STATS = columns(stats_dttm=INT, stats_hh=INT, **_STATS_FIELDS)

PRODUCTS = columns(
    adver_id=TEXT,
    pcode=TEXT,
    product_cate_no=TEXT,
    first_cate=TEXT,
    second_cate=TEXT,
    third_cate=TEXT,
    pnm=TEXT,
    price=LONG,
)
ADVERTISERS = columns(
    adver_id=TEXT,
    ctgr_seq_3=TEXT,
    ctgr_nm_3=TEXT,
    ctgr_seq_2=TEXT,
    ctgr_nm_2=TEXT,
    ctgr_seq_1=TEXT,
    ctgr_nm_1=TEXT,
)
MEDIA = columns(
    media_script_no=TEXT,
    mediasite_no=TEXT,
    media_id=TEXT,
    script_tp_code=TEXT,
    media_size_code=TEXT,
    ending_type=TEXT,
    m_bacon_yn=TEXT,
    advrts_stle_tp_code=TEXT,
    media_cate_info=TEXT,
    media_cate_name=TEXT,
)
CODES = columns(
    code_tp_id=TEXT, code_id=TEXT, code_val=TEXT, use_yn=TEXT, code_desc=TEXT
)
KEYWORDS = columns(kwrd_seq=TEXT, kwrd_nm=TEXT)

# Observed rows store their slot and advertiser. Synthetic rows instead identify the two vectors
# they were interpolated from, along with the interpolation factor.
TRAINING_SET = columns(
    stats_dttm=INT,
    stats_hh=INT,
    features=VectorUDT(),
    label=INT,
    media_script_no=TEXT,
    adver_id=TEXT,
    base=TEXT,
    neighbor=TEXT,
    gap=DOUBLE,
)

INPUT_SCHEMAS = {
    "ad_log": RAW_LOG,
    "labeled_history": LABELED_HISTORY,
    "hourly_stats": BILLING_STATS,
    "shop_products": columns(userid=TEXT, pcode=TEXT, pnm=TEXT, price=LONG),
    "product_links": columns(adver_id=TEXT, product_code=TEXT, adver_cate_no=LONG),
    "standard_categories": columns(
        cate_no=LONG, first_cate=TEXT, second_cate=TEXT, third_cate=TEXT
    ),
    "advertiser_links": columns(user_id=TEXT, ctgr_seq=LONG),
    "category_tree": columns(
        ctgr_seq=LONG,
        ctgr_seq_new=LONG,
        hirnk_ctgr_seq=LONG,
        ctgr_dept=INT,
        ctgr_nm=TEXT,
        user_tp_code=TEXT,
        ctgr_sort_no=INT,
    ),
    "media_sites": columns(site_no=LONG, userid=TEXT, scate=INT),
    "ad_slots": columns(
        slot_no=LONG,
        mediasite_no=LONG,
        userid=TEXT,
        product_type=TEXT,
        m_bacon_yn=TEXT,
        advrts_stle_tp_code=TEXT,
    ),
    "slot_params": columns(
        par_seq=LONG,
        advrts_prdt_code=TEXT,
        script_tp_code=TEXT,
        media_size_code=TEXT,
        par_evlt_tp_code=TEXT,
    ),
    "code_dictionary": CODES,
}
