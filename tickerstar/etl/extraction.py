"""Extract company records from listing pages and assign rejection reasons to invalid rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer

from tickerstar.functions import text
from tickerstar.model import MEASURE_COLUMNS
from tickerstar.operators.markup import RowSelector, extract_html_rows
from tickerstar.operators.sizing import repartition_if_small

_CELL_COLUMNS = ("marketcap", *MEASURE_COLUMNS)


@dataclass(frozen=True)
class SiteLayout:
    """Site-specific settings: the id of the table's container element and the image URL prefix."""

    container_id: str = "companyInfo"
    image_prefix: str = "https://listings.example/images/"

    @property
    def selector(self) -> RowSelector:
        return RowSelector(self.container_id)


DEFAULT_LAYOUT = SiteLayout()


def extract_page_rows(
    pages: DataFrame, selector: RowSelector, keep_empty: bool = False
) -> DataFrame:
    """Explode pages into one row per matching HTML row, with page columns, `row_no` and fields.

    With `keep_empty`, a page with no matches yields one row with a null `row_no`.
    """
    explode = posexplode_outer if keep_empty else posexplode
    page_columns = [column for column in pages.columns if column != "html"]
    return (
        repartition_if_small(pages, "page_id")
        .select(
            *page_columns,
            explode(extract_html_rows("html", selector)).alias("row_no", "fields"),
        )
        .selectExpr(*page_columns, "row_no", "fields.*")
    )


def extract_listing_rows(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, keep_empty: bool = False
) -> DataFrame:
    """Extract the raw text fields of every listing table row, including headers and adverts."""
    return extract_page_rows(pages, layout.selector, keep_empty).selectExpr(
        "* EXCEPT (a_texts, span_texts, img_src, h3_texts, td_texts)",
        "get(a_texts, 0) AS link_text",
        "get(span_texts, 0) AS span_text",
        "get(img_src, 0) AS image_src",
        "h3_texts",
        "td_texts",
    )


def extract_listing_records(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, keep_empty: bool = False
) -> DataFrame:
    """Parse each listing row into a record, with a rejection `reason` that is null if it is valid.

    Fields are extracted by position and are not trimmed. Only the market name is optional.
    """
    records = extract_listing_rows(pages, layout, keep_empty).selectExpr(
        "* EXCEPT (span_text, h3_texts, td_texts)",
        "get(h3_texts, 0) AS companyfullname",
        f"{text.before_first_space('link_text')} AS stockshortname",
        f"{text.strip_parentheses(text.after_first_space('link_text'))} AS stockcode",
        "span_text AS marketname",
        f"{text.image_label('image_src', layout.image_prefix)} AS shariah",
        "get(h3_texts, 1) AS sector",
        *(
            f"get(td_texts, {index}) AS {name}"
            for index, name in enumerate(_CELL_COLUMNS)
        ),
    )
    return records.selectExpr(
        "* EXCEPT (image_src)",
        f"""CASE WHEN link_text IS NULL THEN 'no_link'
                 WHEN stockcode IS NULL THEN 'no_code'
                 WHEN image_src IS NULL THEN 'no_image'
                 WHEN shariah IS NULL THEN 'bad_image_url'
                 WHEN sector IS NULL THEN 'no_sector'
                 WHEN {_CELL_COLUMNS[-1]} IS NULL THEN 'too_few_cells'
            END AS reason""",
    )
