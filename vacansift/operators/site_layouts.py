"""Parse each page using the site layout that was in effect at capture time."""

from dataclasses import replace

from pyspark.sql import DataFrame

from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.extraction import explode_pages, record_schema
from vacansift.operators.joins import lookup_join
from vacansift.operators.matching import RecordReader
from vacansift.operators.relational import aggregate, with_columns

# Maps the job card container and each field to the `site_layouts` column that holds its selector.
SELECTOR_COLUMNS = {
    "container": "card_selector",
    "title": "title_selector",
    "date": "date_selector",
    "business": "business_selector",
    "location_parts": "location_selector",
    "salary": "salary_selector",
    "href": "link_selector",
}

_SELECTOR_STEP_PATTERN = r"[A-Za-z][\w-]*+(?:\.[\w-]++)*+"
_READERS_PER_TASK = 32


def build_layout_histories(layouts: DataFrame) -> DataFrame:
    """Collect each site's layouts into a `history` array, oldest first. Malformed selectors become null."""
    selector_exprs = ", ".join(
        rf"regexp_substr({column}, r'(?U)^{_SELECTOR_STEP_PATTERN}(?: {_SELECTOR_STEP_PATTERN})*+\z')"
        for column in SELECTOR_COLUMNS.values()
    )
    layout_struct = (
        f"struct(valid_from, layout_id, array({selector_exprs}) AS selectors)"
    )
    return aggregate(
        layouts, ["site_id"], history=f"sort_array(collect_list({layout_struct}))"
    )


def extract_site_cards(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract cards like `extract_cards`, adding the `layout_id` used to parse each page. The HTML is read once.

    A page with no extracted cards yields one row with a null `card_pos` and a `page_fault` of 'no_layout',
    'bad_page' (null html) or 'no_cards'.
    """
    effective_layout = "try_element_at(filter(history, layout -> layout.valid_from <= captured_at), -1)"
    with_layout = with_columns(
        lookup_join(pages, build_layout_histories(layouts), ["site_id"], "left"),
        layout=effective_layout,
    )
    fault_expr = "CASE WHEN layout IS NULL THEN 'no_layout' WHEN html IS NULL THEN 'bad_page' ELSE 'no_cards' END"
    projected = with_layout.selectExpr(
        *pages.columns,
        "layout.layout_id",
        "layout.selectors",
        f"{fault_expr} AS page_fault",
    )
    reader_cache: dict[tuple, RecordReader] = {}

    def parse_page(html: str, selectors: list[str | None] | None) -> list | None:
        if selectors is None or selectors[0] is None:
            return None
        if (key := tuple(selectors)) not in reader_cache:
            if len(reader_cache) == _READERS_PER_TASK:
                reader_cache.clear()
            reader_cache[key] = RecordReader(_card_layout(*selectors))
        return reader_cache[key](html) or None

    schema = record_schema(JOB_CARD, "card_pos")
    return explode_pages(
        projected, parse_page, schema, mark_bad_pages=True, arguments=["selectors"]
    )


def _card_layout(*selectors: str | None) -> Layout:
    selector_by_name = dict(zip(SELECTOR_COLUMNS, selectors, strict=True))
    fields = {
        name: replace(field, selector=selector_by_name[name])
        for name, field in JOB_CARD.fields.items()
    }
    return Layout(selector_by_name["container"], fields, inside_only=True)
