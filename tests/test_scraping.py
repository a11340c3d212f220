"""Tests for menu page and sitemap scraping. All pages and URLs are synthetic; some are deliberately malformed."""

import json
import re
from html import unescape
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import assert_rows_equal
from tiffin.plans import catalog
from tiffin.sources.catalog_export import read_catalog_csv
from tiffin.sources.tables import read_table

DEFAULT_SIZES = ["regular", "medium", "large"]


def page(
    name="pie",
    price="9",
    crumbs=("home", "pies", "pie"),
    image='src="a.jpg"',
    main="",
    rest="",
) -> str:
    breadcrumb_html = "".join(
        f"<li><a><span>{crumb}</span></a></li>" for crumb in crumbs
    )
    return f"""<!DOCTYPE html><![odd section]><body><nav><span class="price text-left">0</span></nav>
        <!-- <h1><span>comment</span></h1> --><script>"<h1><span>script</span></h1>"</script></p>
        <ul class="breadcrumb">{breadcrumb_html}</ul>
        <section id="main-section"><H1>{f"<span>{name}</span>" if name else "Not found"}</H1>
        <div class="wide col-md-6"><img src="badge.png"><br/><img class='x element-left-40' {image}></div>
        <span class="price-note text-left">from</span>
        {"" if price is None else f'<span class="text-left big price">{price}</span>'}{main}</section>{rest}"""


PAGES = {
    "plain": page(),
    "copy": page(),
    "rich": page(
        name="<b>éCLAIR</b>  baker&#x27;s fig-pie<script>x</script> ",
        price="\n 12.50&nbsp;",
        image='src="a.jpg?w=1&amp;h=2"',
        main="""<ul class="ul-list features-list element-top-1"><li> thin </li><li>deep</li><li>thin</li></ul>
            <div class="col-md-12 col-xs-12"><p class="sub-description lead"> s | l |</p></div>
            <table><tr><th>s</th><th>1</th></tr><tr><th>alone</th><td>0</td></tr>
            <tr><th> l </th><th> 3 </th><th>x</th></tr><tr><th>s</th><th>2</th></tr></table>""",
        rest="<p>filler</p>" * 20_000
        + '<section id="main-section-mobile"><div class="p-text-description lead">'
        + '<p> a, "b"\n<em>c\\</em> </p><p>z</p>',
    ),
    "drink": page(crumbs=("beverages", "tea")),
    "error": page(name=None),
    "unpriced": page(price=" \n", crumbs=()),
    "no-category": page(crumbs=("home",)),
    "no-image": page(image=""),
    "no-price": page(price=None),
    "word-price": page(price="ask"),
}


def page_rows() -> list[dict]:
    return [{"file_name": name, "html": html} for name, html in PAGES.items()]


def test_scrape_catalog_csv_writes_products_and_quarantines_invalid_pages(
    spark, tables, tmp_path
):
    products_df = catalog.scrape_catalog_csv(
        spark, tables(product_pages=page_rows()), str(tmp_path / "out")
    )
    assert_rows_equal(
        products_df,
        [
            ("plain", "Pie", "", 9.0, "pies", "a.jpg"),
            ("copy", "Pie", "", 9.0, "pies", "a.jpg"),
            ("drink", "Pie", "", 9.0, "beverages", "a.jpg"),
            (
                "rich",
                "Éclair  Baker's Fig-pie ",
                ' a, "b"\nc\\ ',
                12.5,
                "pies",
                "a.jpg?w=1&h=2",
            ),
        ],
    )
    assert_rows_equal(
        read_catalog_csv(spark, str(tmp_path / "out/csv")),
        products_df.drop("file_name"),
    )
    assert {
        part_file.read_text().split("\n")[0]
        for part_file in tmp_path.glob("out/csv/*.csv")
    } == {"name,description,price,category,image"}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/pages/outcome=rejected")).select(
            "file_name", "reason"
        ),
        [
            ("no-category", "no_category"),
            ("no-image", "no_image"),
            ("no-price", "bad_price"),
            ("word-price", "bad_price"),
        ],
    )


def test_scrape_catalog_json_writes_nested_json_lines(spark, tables, tmp_path):
    products_df = catalog.scrape_catalog_json(
        spark, tables(product_pages=page_rows()), str(tmp_path / "out")
    )
    assert_rows_equal(
        products_df,
        [
            ("plain", "pies", "9", [], DEFAULT_SIZES, []),
            ("copy", "pies", "9", [], DEFAULT_SIZES, []),
            ("drink", "beverages", "9", None, None, None),
            (
                "rich",
                "pies",
                "12.50",
                ["thin", "deep", "thin"],
                ["s", "l", ""],
                [("l", "3"), ("s", "2")],
            ),
        ],
    )
    records = [
        json.loads(line)
        for path in tmp_path.glob("out/json/*.json")
        for line in path.read_text().splitlines()
    ]
    [drink_record] = [record for record in records if record["category"] == "beverages"]
    [rich_record] = [record for record in records if record["price"] == "12.50"]
    assert list(drink_record) == ["name", "description", "price", "category", "image"]
    assert list(rich_record) == [*drink_record, "crusts", "crustSizes", "prices"]
    assert rich_record["prices"] == {"l": "3", "s": "2"}


def test_scraped_pages_load_into_product_table(spark, settings, tables):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(
        catalog.pages_to_product_table(spark, tables(product_pages=page_rows())),
        [
            (1, "Pie", "", "pies", "a.jpg", 9.0),
            (2, "Pie", "", "beverages", "a.jpg", 9.0),
            (3, "Pie", "", "pies", "a.jpg", 9.0),
            (
                4,
                "Éclair  Baker's Fig-pie ",
                ' a, "b"\nc\\ ',
                "pies",
                "a.jpg?w=1&h=2",
                12.5,
            ),
        ],
    )


def scrape_with_regex(file_name: str, html: str) -> tuple | None:
    """Return the expected CSV and JSON job rows for a page, or None. The regexes assume the sample page layout."""
    html = re.sub(
        r"<!--.*?-->|<script>.*?</script>|<nav>.*?</nav>", "", html, flags=re.DOTALL
    )

    def find_text(pattern: str, within: str = ".*") -> list[str]:
        section = re.search(within, html, re.DOTALL)
        matches = re.findall(
            pattern, section[0] if section else "", re.DOTALL | re.IGNORECASE
        )
        return [unescape(re.sub("<.*?>", "", text)) for text in matches]

    names = find_text("<h1><span>(.*?)</span>")
    crumbs = find_text("<span>(.*?)</span></a>")
    images = find_text("src=[\"'](.*?)[\"']", within="<img[^>]*element-left-40[^>]*>")
    prices = find_text(
        r'<span class="(?:price text-left|text-left big price)">\s*([\d.]+)\s*</span>'
    )
    if not (names and len(crumbs) >= 2 and images and prices):
        return None
    name = " ".join(word.capitalize() for word in names[0].split(" "))
    description = "".join(find_text('p-text-description lead"><p>(.*?)</p>'))
    crusts = [
        crust.strip()
        for crust in find_text("<li>(.*?)</li>", within="element-top-1.*?</ul>")
    ]
    sizes = [
        size.strip()
        for text in find_text('sub-description lead">(.*?)</p>')
        for size in text.split("|")
    ]
    rows = zip(
        find_text(r"<tr><th>\s*([^<]*?)\s*</th><th>"),
        find_text(r"<tr><th>[^<]*</th><th>\s*(.*?)\s*</th>"),
    )
    options = (
        (None,) * 3
        if crumbs[-2] == "beverages"
        else (crusts, sizes or DEFAULT_SIZES, sorted(dict(rows).items()))
    )
    flat_row = file_name, name, description, float(prices[0]), crumbs[-2], images[0]
    return flat_row, (file_name, crumbs[-2], prices[0], *options)


def test_scraped_sample_pages_match_regex_reference(spark, sample_dir, tmp_path):
    pages = read_table(spark, sample_dir, "product_pages").collect()
    flat_rows, nested_rows = zip(
        *filter(None, (scrape_with_regex(*page) for page in pages))
    )
    products_df = catalog.scrape_catalog_csv(spark, sample_dir, str(tmp_path))
    assert_rows_equal(products_df, list(flat_rows))
    assert_rows_equal(
        read_catalog_csv(spark, str(tmp_path / "csv")), products_df.drop("file_name")
    )
    assert_rows_equal(catalog.scrape_catalog_json(spark, sample_dir), list(nested_rows))

    valid_rows = [row[1:] for row in sorted(flat_rows) if len(row[2]) <= 500]
    loaded_df = catalog.pages_to_product_table(spark, sample_dir).select(
        "product_id", *products_df.columns[1:]
    )
    assert_rows_equal(
        loaded_df, [(product_id, *row) for product_id, row in enumerate(valid_rows, 1)]
    )


def test_pending_pages_handle_sitemap_edge_cases(spark, tables, tmp_path):
    documents = [
        '<s:urlset xmlns:s="urn:x"><s:url><s:loc>\n h://one/a </s:loc></s:url>'
        + "<s:url><s:loc>h://two/a</s:loc></s:url></s:urlset>",
        "<urlset><loc>h://x/outside</loc><url/><url><loc><![CDATA[h://x/b?p=1&q]]></loc></url></urlset>",
        "<urlset><url><loc>h://a/a</loc><loc>h://x/dir/</loc>"
        + "<loc>h://x/done</loc><loc>h://x/Done&amp;</loc></url></urlset>",
        "<urlset><url><loc>h://x/lost</loc></url>",
        "",
    ]
    data_dir = tables(
        sitemaps=[
            {"sitemap_id": i, "xml_text": xml} for i, xml in enumerate(documents)
        ][::-1],
        product_pages=[{"file_name": "done", "html": ""}],
    )
    pending_df = catalog.pending_product_pages(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        pending_df,
        [("a", "h://one/a"), ("b?p=1&q", "h://x/b?p=1&q"), ("Done&", "h://x/Done&")],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/outcome=rejected")).select("sitemap_id"),
        [(3,), (4,)],
    )


def test_pending_pages_match_minidom_reference(spark, sample_dir):
    first_urls = {}
    for sitemap in (
        read_table(spark, sample_dir, "sitemaps").orderBy("sitemap_id").collect()
    ):
        try:
            document = minidom.parseString(sitemap.xml_text)
        except ExpatError:
            continue
        for loc in document.getElementsByTagName("loc"):
            url = "".join(node.data for node in loc.childNodes).strip()
            first_urls.setdefault(url.rsplit("/", 1)[-1], url)
    excluded_names = {
        "",
        *(
            row.file_name
            for row in read_table(spark, sample_dir, "product_pages").collect()
        ),
    }
    assert_rows_equal(
        catalog.pending_product_pages(spark, sample_dir),
        [item for item in first_urls.items() if item[0] not in excluded_names],
    )
