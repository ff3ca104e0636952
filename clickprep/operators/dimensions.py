"""Flatten the operational tables into product, advertiser, media, code and keyword dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, nvl, struct, try_divide, when

from clickprep import schemas
from clickprep.functions.codes import parse_size
from clickprep.operators.joins import join_many_to_many

# The category tree type used to classify advertisers.
ADVERTISER_TREE_CODE = "01"
# The evaluation type of the active slot settings.
ACTIVE_EVALUATION_CODE = "04"
# Inclusive range of the site categories used for modeling.
SITE_CATEGORIES = (1, 17)
# Code types in the code dictionary, and the placeholder size codes that have no actual size.
SIZE_CODE_TYPE = "MEDIA_SIZE_CODE"
KEYWORD_CODE_TYPE = "KEYWORD"
SIZELESS_CODES = ("16", "99")


def join_product_categories(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each product link to the names of its three standard category levels."""
    return links.join(
        categories, links["adver_cate_no"] == categories["cate_no"]
    ).select(
        "adver_id",
        col("product_code").alias("pcode"),
        col("cate_no").cast("string").alias("product_cate_no"),
        "first_cate",
        "second_cate",
        "third_cate",
    )


def product_dimension(
    links: DataFrame, categories: DataFrame, shop: DataFrame
) -> DataFrame:
    """Build the product dimension: each linked product with its categories, name and price.

    The join on product code is null-safe within each advertiser. Duplicate join keys fan out.
    """
    null_safe_key = {
        "has_code": col("pcode").isNotNull(),
        "pcode": nvl("pcode", lit("")),
    }
    joined_df = join_many_to_many(
        join_product_categories(links, categories).withColumns(null_safe_key),
        shop.withColumnRenamed("userid", "adver_id").withColumns(null_safe_key),
        ["adver_id", *null_safe_key],
    )
    products_df = joined_df.withColumn("pcode", when(col("has_code"), col("pcode")))
    return products_df.select(schemas.PRODUCTS.names)


def summarize_products(
    links: DataFrame, categories: DataFrame, shop: DataFrame
) -> DataFrame:
    """Compute the ``listings`` count and minimum ``price`` per product and ``first_cate``.

    Equivalent to aggregating :func:`product_dimension` over non-null product codes. Both sides are
    pre-aggregated to avoid the join fan-out.
    """
    join_keys = ["adver_id", "pcode"]
    link_counts = (
        join_product_categories(links, categories)
        .groupBy(*join_keys, "first_cate")
        .count()
    )
    offer_stats = shop.groupBy(col("userid").alias("adver_id"), "pcode").agg(
        count("*").alias("offers"), F.min("price").alias("price")
    )
    listings = (col("count") * col("offers")).alias("listings")
    return link_counts.join(offer_stats, join_keys).select(
        *join_keys, "first_cate", listings, "price"
    )


def build_category_paths(tree: DataFrame) -> DataFrame:
    """Return every complete advertiser category path from depth 3 up to depth 1.

    Each depth has a row ID ``node_N``, a current category number ``ctgr_seq_N`` and a name
    ``ctgr_nm_N``. A child references its parent's current category number, not its row ID.
    """

    def select_level(depth: int) -> DataFrame:
        is_at_depth = (col("ctgr_dept") == depth) & (
            col("user_tp_code") == ADVERTISER_TREE_CODE
        )
        parent_cols = (
            [col("hirnk_ctgr_seq").alias(f"ctgr_seq_{depth - 1}")] if depth > 1 else []
        )
        return tree.filter(is_at_depth).select(
            col("ctgr_seq").alias(f"node_{depth}"),
            col("ctgr_seq_new").alias(f"ctgr_seq_{depth}"),
            col("ctgr_nm").alias(f"ctgr_nm_{depth}"),
            *parent_cols,
        )

    paths_df = (
        select_level(3)
        .join(select_level(2), "ctgr_seq_2")
        .join(select_level(1), "ctgr_seq_1")
    )
    prefixes = ("node", "ctgr_seq", "ctgr_nm")
    return paths_df.select(
        [f"{prefix}_{depth}" for depth in (3, 2, 1) for prefix in prefixes]
    )


def advertiser_dimension(links: DataFrame, tree: DataFrame) -> DataFrame:
    """Build the advertiser dimension, with one category path per advertiser.

    Links reference the row ID of a path's leaf. If an advertiser has several paths, keep the one
    with the lowest leaf category number (nulls last), breaking ties by row IDs.
    """
    leaf_seq = col("ctgr_seq_3")
    sort_key = struct(leaf_seq.isNull(), leaf_seq, "node_3", "node_2", "node_1")
    path_cols = schemas.drop_fields(schemas.ADVERTISERS, "adver_id").names
    path = struct(*[col(name).cast("string").alias(name) for name in path_cols])
    return (
        links.select(col("user_id").alias("adver_id"), col("ctgr_seq").alias("node_3"))
        .join(build_category_paths(tree), "node_3")
        .groupBy("adver_id")
        .agg(min_by(path, sort_key).alias("path"))
        .select("adver_id", "path.*")
    )


def join_site_categories(sites: DataFrame, tree: DataFrame) -> DataFrame:
    """Join sites in the modeled categories to their category names, one row per matching node."""
    modeled_sites = sites.filter(col("scate").between(*SITE_CATEGORIES))
    return modeled_sites.join(tree, col("scate") == col("ctgr_sort_no")).select(
        col("site_no").alias("mediasite_no"),
        col("scate").cast("string").alias("media_cate_info"),
        col("ctgr_nm").alias("media_cate_name"),
    )


def media_dimension(
    slots: DataFrame, sites: DataFrame, tree: DataFrame, params: DataFrame
) -> DataFrame:
    """Join each slot to its site category and active settings. Multiple matches fan out."""
    active_params = params.filter(col("par_evlt_tp_code") == ACTIVE_EVALUATION_CODE)
    return (
        slots.join(join_site_categories(sites, tree), "mediasite_no")
        .join(active_params, col("slot_no") == col("par_seq"))
        .withColumnsRenamed({"userid": "media_id", "product_type": "ending_type"})
        .withColumn("media_script_no", col("slot_no"))
        .select([col(name).cast("string") for name in schemas.MEDIA.names])
    )


def keyword_dimension(codes: DataFrame) -> DataFrame:
    """Return all keywords in the code dictionary, including inactive ones."""
    keywords = codes.filter(col("code_tp_id") == KEYWORD_CODE_TYPE)
    return keywords.select(
        col("code_id").alias("kwrd_seq"), col("code_val").alias("kwrd_nm")
    )


def parse_slot_sizes(codes: DataFrame) -> DataFrame:
    """Parse each size code into width, height and aspect ratio.

    Placeholder codes are excluded, and malformed sizes yield nulls.
    """
    width, height = parse_size(col("code_val"))
    is_size = (col("code_tp_id") == SIZE_CODE_TYPE) & ~col("code_id").isin(
        *SIZELESS_CODES
    )
    return codes.filter(is_size).select(
        col("code_id").alias("media_size_code"),
        width.alias("width"),
        height.alias("height"),
        try_divide(width, height).alias("size_ratio"),
    )


def join_slot_sizes(media: DataFrame, codes: DataFrame) -> DataFrame:
    """Add sizes to the media dimension, dropping slots with an unknown or placeholder size code."""
    joined_df = media.join(parse_slot_sizes(codes), "media_size_code")
    return joined_df.select(*schemas.MEDIA.names, "width", "height", "size_ratio")
