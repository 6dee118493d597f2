"""The crawl's three record kinds, as typed rows and as text lines: a tag, a space and '|'-delimited values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.functions.text import substring_after, split_literal, strict_cast
from sparklane.functions.times import DATE_PATTERN
from sparklane.operators.columns import compute_once
from sparklane.operators.listing.items import CREDIT_COLUMNS, REQUIRED_VALUES

SEPARATOR = "|"

_NUMBER_TYPES = {"is_tmall": "int"} | dict.fromkeys(CREDIT_COLUMNS, "bigint")


@dataclass(frozen=True)
class RecordKind:
    """A record layout: its tag and the columns that precede the crawl date.

    An item produces the record if it has all `REQUIRED_VALUES` through `last_needed`. Values aren't escaped, so only
    the name, which is the second field, may contain the separator.
    """

    tag: str
    columns: tuple[str, ...]
    last_needed: str
    has_name: bool = True


RECORD_KINDS = (
    RecordKind(
        "goods_base_info",
        ("goods_id", "goods_name", "store_id", "class_one", "class_two", "class_three"),
        "nick",
    ),
    RecordKind(
        "store_base_info",
        ("store_id", "store_name", "is_tmall", "location_city"),
        "shopLink",
    ),
    RecordKind(
        "store_credit_info", ("store_id", *CREDIT_COLUMNS), "delivery", has_name=False
    ),
)


def gives(kind: RecordKind) -> Column:
    """Check whether a row from `extract_items_through_first_bad` has the fields required for this record kind."""
    field_order = list(REQUIRED_VALUES)
    optional_fields = field_order[field_order.index(kind.last_needed) + 1 :]
    return F.isnull("missing_field") | F.col("missing_field").isin(optional_fields)


def build_typed_records(items: DataFrame, kind: RecordKind) -> DataFrame:
    """Build the records of one kind from the output of `extract_items_through_first_bad`."""
    return items.filter(gives(kind)).select(
        "page_id", "item_pos", *kind.columns, "crawl_date"
    )


def build_text_records(items: DataFrame) -> DataFrame:
    """Build records of all kinds, as `tag` and `record` text, from the output of `extract_items_through_first_bad`."""
    record_exprs = {
        kind.tag: F.when(
            gives(kind), F.concat_ws(SEPARATOR, *kind.columns, "crawl_date")
        )
        for kind in RECORD_KINDS
    }
    tagged = items.withColumns(record_exprs).unpivot(
        ["page_id", "item_pos", "crawl_date"], list(record_exprs), "tag", "record"
    )
    return tagged.filter(F.isnotnull("record"))


def record_line() -> Column:
    """Format a text record as an output line."""
    return F.concat_ws(" ", "tag", "record").alias("line")


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse each `line`, adding `copies`, `tag`, `crawl_date`, `record_values` and `store_id`.

    `record_values` is null for lines that aren't valid records.
    """
    deduplicated = lines.groupBy("line").agg(F.count("*").alias("copies"))
    tokenized = compute_once(
        deduplicated,
        tag=F.substring_index("line", " ", 1),
        pieces=split_literal(substring_after("line", " "), SEPARATOR),
    )
    with_date = compute_once(
        tokenized,
        crawl_date=strict_cast(
            F.try_element_at("pieces", F.lit(-1)), DATE_PATTERN, "date"
        ),
    )
    is_kind = {
        kind: (F.col("tag") == kind.tag) & F.isnotnull("crawl_date")
        for kind in RECORD_KINDS
    }
    values = F.coalesce(
        *(F.when(matches, _record_values(kind)) for kind, matches in is_kind.items())
    )
    store_id_index = F.coalesce(
        *(
            F.when(matches, kind.columns.index("store_id"))
            for kind, matches in is_kind.items()
        )
    )
    parsed = with_date.withColumn("record_values", values).drop("pieces")
    return parsed.withColumn("store_id", F.get("record_values", store_id_index))


def cast_parsed_records(parsed_lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the distinct records of one kind from the output of `parse_record_lines`, cast to typed columns."""
    typed_cols = (
        F.get("record_values", index)
        .try_cast(_NUMBER_TYPES.get(name, "string"))
        .alias(name)
        for index, name in enumerate(kind.columns)
    )
    records = parsed_lines.filter(
        (F.col("tag") == kind.tag) & F.isnotnull("record_values")
    )
    return records.select(*typed_cols, "crawl_date").distinct()


def _record_values(kind: RecordKind) -> Column:
    """Return the tokens in `pieces` before the date, joining any extra tokens back into the name field."""
    field_count = len(kind.columns)
    extra_count = F.array_size("pieces") - field_count - 1
    if not kind.has_name:
        return F.when(extra_count == 0, F.slice("pieces", 1, field_count))
    name = F.array_join(F.slice("pieces", 2, extra_count + 1), SEPARATOR)
    return F.when(
        extra_count >= 0,
        F.concat(
            F.array(F.get("pieces", 0), name),
            F.slice("pieces", extra_count + 3, field_count - 2),
        ),
    )
