"""Build the product catalog from downloaded menu pages and find the pages still to download."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    get,
    initcap,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tiffin.functions.columns import make_struct, with_column_no_inline
from tiffin.functions.markup import select_html, select_xml
from tiffin.functions.numbers import parse_decimal
from tiffin.functions.text import strip
from tiffin.operators.skew import repartition_across_cluster

# CSS selectors for each product field on a menu page.
MENU_SELECTORS = {
    "name": "h1 span",
    "description": "section#main-section-mobile div.p-text-description.lead p",
    "breadcrumbs": "ul.breadcrumb li a span",
    "image": "div.col-md-6 img.element-left-40",
    "price": "section#main-section span.price.text-left",
    "crusts": "ul.ul-list.features-list.element-top-1 li",
    "sizes": "div.col-md-12.col-xs-12 p.sub-description.lead",
    "price_rows": "section#main-section table tr",
}
# Fallback sizes for pages that list none, and the category that has no crust or size options.
DEFAULT_SIZES = ["regular", "medium", "large"]
BEVERAGES = "beverages"


def extract_catalog(
    pages: DataFrame, selectors: Mapping[str, str] = MENU_SELECTORS
) -> DataFrame:
    """Extract one product per page, setting ``reason`` for invalid pages.

    Pages with no product name or an empty price have nothing for sale and are dropped.
    """
    page = col("page")

    def first_match(selector_name: str, field: str = "text") -> Column:
        return get(page[selector_name][field], 0)

    # Repartition first: parsing costs far more than the shuffle, and compressed pages yield few, uneven input splits.
    parsed = with_column_no_inline(
        repartition_across_cluster(pages, "file_name"),
        "page",
        select_html("html", selectors),
    )
    products = parsed.select(
        "file_name",
        "html",
        initcap(first_match("name")).alias("name"),
        coalesce(first_match("description"), lit("")).alias("description"),
        strip(first_match("price")).alias("price"),
        try_element_at(page["breadcrumbs"]["text"], lit(-2)).alias("category"),
        first_match("image", "src").alias("image"),
        transform(page["crusts"]["text"], strip).alias("crusts"),
        coalesce(
            transform(split(first_match("sizes"), r"\|"), strip), lit(DEFAULT_SIZES)
        ).alias("crust_sizes"),
        _extract_size_prices(page["price_rows"]["headers"]).alias("prices"),
    ).where(isnotnull("name") & ~col("price").eqNullSafe(""))

    reason = (
        when(isnull("category"), "no_category")
        .when(isnull("image"), "no_image")
        .when(parse_decimal("price").isNull(), "bad_price")
    )
    option_cols = {
        name: when(col("category") != BEVERAGES, col(name))
        for name in ("crusts", "crust_sizes", "prices")
    }
    return products.withColumns({**option_cols, "reason": reason})


def _extract_size_prices(table_rows: Column) -> Column:
    """Extract ``(size, price)`` structs from table header cells, sorted by size and keeping the last row per size."""
    entries = transform(
        F.filter(table_rows, lambda cells: array_size(cells) >= 2),
        lambda cells: make_struct(size=strip(cells[0]), price=strip(cells[1])),
    )
    deduplicated = aggregate(
        entries,
        array().cast("array<struct<size: string, price: string>>"),
        lambda acc, entry: array_append(
            F.filter(acc, lambda existing: existing["size"] != entry["size"]), entry
        ),
    )
    return sort_array(deduplicated)


def parse_sitemaps(sitemaps: DataFrame) -> DataFrame:
    """Parse each sitemap into ``urls`` in document order, with any parse error in ``reason``."""
    parsed = sitemaps.withColumn("found", select_xml("xml_text", "url", "loc"))
    return parsed.select(
        *sitemaps.columns,
        col("found.texts").alias("urls"),
        col("found.error").alias("reason")
    )


def find_pending_pages(sitemaps: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the files listed in ``parse_sitemaps`` output but missing from ``pages``, each with its first URL."""
    urls = sitemaps.select("sitemap_id", posexplode("urls").alias("pos", "url"))
    with_file_name = with_column_no_inline(urls, "url", strip("url")).withColumn(
        "file_name", substring_index("url", "/", -1)
    )
    by_file = with_file_name.where(col("file_name") != "").groupBy("file_name")
    return by_file.agg(min_by("url", struct("sitemap_id", "pos")).alias("url")).join(
        pages, "file_name", "left_anti"
    )
