"""Route and handle raw search form submissions based on their text, area and action."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, length, lit, translate, when

from regilink.functions.formats import SIRET, matches_pattern
from regilink.functions.labels import association_flag, entity_type_label
from regilink.functions.text import WHITE_SPACE, null_if_empty
from regilink.operators.lookup import OK, find_records, lookup_stats
from regilink.operators.summaries import union_by_name
from regilink.search.answers import search_results
from regilink.search.index import SearchIndex
from regilink.sources.scratch import materialize

POSTAL_CODE_LENGTH = 5


def classify_requests(raw_requests: DataFrame) -> DataFrame:
    """Route each submission to ``siret``, ``search`` or ``stats``, or mark it ``rejected``.

    Text of 14 digits, ignoring whitespace, is a SIRET lookup; any other text is a search. A
    five-character area is a postal code, required for statistics; any other area is a prefix.
    """
    text = col("text")
    area = col("area")
    route = col("route")
    trimmed = {
        name: null_if_empty(btrim(name, lit(WHITE_SPACE))) for name in ("text", "area")
    }
    digits = translate(text, WHITE_SPACE, "")
    is_postal_code = length(area) == POSTAL_CODE_LENGTH
    is_search = (col("action") == "search") & text.isNotNull()
    return (
        raw_requests.select("request_id", "action", "text", "area")
        .distinct()
        .withColumns(trimmed)
        .withColumn(
            "route",
            when(is_search & matches_pattern(digits, SIRET), "siret")
            .when(is_search, "search")
            .when((col("action") == "stats") & is_postal_code, "stats")
            .otherwise("rejected"),
        )
        .select(
            "request_id",
            "route",
            when(route == "siret", digits).alias("siret"),
            when(route == "search", text).alias("q"),
            when((route == "search") & ~is_postal_code, area).alias("dept"),
            when(route.isin("search", "stats") & is_postal_code, area).alias(
                "postal_code"
            ),
        )
    )


def answer_form_requests(
    raw_requests: DataFrame, records: DataFrame, stats: DataFrame, index: SearchIndex
) -> DataFrame:
    """Return the route, outcome and response summary for each submission."""
    requests = materialize(classify_requests(raw_requests), "submissions")

    def select_route(route: str, *columns: str) -> DataFrame:
        return requests.filter(col("route") == route).select("request_id", *columns)

    entity_type = when(
        col("outcome") == OK, entity_type_label(association_flag(col("rna")))
    )
    responses = {
        "rejected": select_route("rejected").withColumn("outcome", lit("REJECTED")),
        "siret": find_records(
            records.select("siret", "rna"), select_route("siret", "siret")
        ).select("request_id", "outcome", entity_type.alias("kind")),
        "search": search_results(
            index, select_route("search", "q", "dept", "postal_code")
        ).select(
            "request_id",
            "outcome",
            col("count").alias("hits"),
            col("results.siret").alias("sirets"),
        ),
        "stats": lookup_stats(stats, select_route("stats", "postal_code")).select(
            "request_id", "outcome", "total_entites", "repartition.associations"
        ),
    }
    return union_by_name(
        df.select("request_id", lit(route).alias("route"), *df.columns[1:])
        for route, df in responses.items()
    )
