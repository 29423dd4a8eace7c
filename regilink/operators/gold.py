"""Silver-to-gold transformations: the golden record, its aggregates and presentation views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    md5,
    struct,
    when,
    zeroifnull,
)

from regilink.functions import labels
from regilink.functions.formats import ACTIVE_STATUS, is_valid_point
from regilink.functions.text import departement, null_if_empty
from regilink.operators.joins import anti_join, skew_safe_join
from regilink.operators.normalize import require_columns
from regilink.operators.summaries import union_by_name
from regilink.sources.scratch import materialize


def deduplicate_links_by_siret(links: DataFrame) -> DataFrame:
    """Return one row per linked siret, with its smallest association id as ``rna``."""
    return links.groupBy("siret").agg(F.min("id_rna").alias("rna"))


def attach_association(establishments: DataFrame, links: DataFrame) -> DataFrame:
    """Join at most one association id to each silver establishment and apply gold column names."""
    deduplicated_links = deduplicate_links_by_siret(links)
    return skew_safe_join(establishments, deduplicated_links, "siret", "left").select(
        "siret",
        "status",
        col("enseigne").alias("name"),
        "code_postal",
        col("commune").alias("city"),
        "rna",
    )


def select_postal_coordinates(addresses: DataFrame) -> DataFrame:
    """Select the coordinates of one address per postal code, as strings.

    Addresses with valid coordinates are preferred. One is chosen by hash, which is deterministic
    and, unlike min or max, is not biased towards outliers. If none is valid, each coordinate falls
    back to its minimum string value.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    point_hash = md5(concat_ws(" ", latitude, longitude))
    valid_point = when(
        is_valid_point(latitude, longitude), struct(point_hash, latitude, longitude)
    )
    return addresses.groupBy("code_postal").agg(
        *(
            coalesce(F.min(valid_point)[axis], F.min(axis)).alias(axis)
            for axis in ("latitude", "longitude")
        )
    )


def attach_coordinates(records: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add each record's postal code coordinates and a flag for whether a latitude is present."""
    return skew_safe_join(
        records, select_postal_coordinates(addresses), "code_postal", "left"
    ).select(
        *records.columns,
        "latitude",
        "longitude",
        labels.is_address_validated(col("latitude")).alias("is_ban_validated"),
    )


def golden_record(
    establishments: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build exactly one enriched row per silver establishment row."""
    return attach_coordinates(attach_association(establishments, links), addresses)


def _entity_counts() -> list[Column]:
    total, linked = count("*"), count("rna")
    return [
        total.alias("total_entites"),
        linked.alias("associations"),
        (total - linked).alias("entreprises_pures"),
    ]


def postal_stats(records: DataFrame) -> DataFrame:
    """Count records per postal code (including null): in total, with an ``rna`` and without."""
    return records.groupBy("code_postal").agg(*_entity_counts())


def area_rollup(golden: DataFrame) -> DataFrame:
    """Roll up postal stats and active/validated counts by postal code, département and country."""
    postal_counts = golden.groupBy("code_postal").agg(
        *_entity_counts(),
        count_if(col("status") == ACTIVE_STATUS).alias("active"),
        count_if("is_ban_validated").alias("validated"),
    )
    count_cols = postal_counts.columns[1:]
    areas = {
        "postal_code": col("code_postal"),
        "departement": departement(col("code_postal")),
        "country": lit(None).cast("string"),
    }
    levels = (
        struct(lit(level).alias("level"), area.alias("area"))
        for level, area in areas.items()
    )
    default_country_row = golden.sparkSession.sql("SELECT 'country' AS level")
    return (
        postal_counts.select(inline(array(*levels)), *count_cols)
        .unionByName(default_country_row, allowMissingColumns=True)
        .groupBy("level", "area")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def _legal_unit_link_counts(establishments: DataFrame, links: DataFrame) -> DataFrame:
    """Return partial counts of ``linked`` sirets and distinct ``associations`` to sum per siren.

    A placeholder siret can have many sirens and many links, so a direct join would fan out.
    Instead, each legal unit takes the link count of its most linked siret and enumerates only the
    additional associations from its other sirets.
    """
    if "id_rna_twins" not in links.columns:
        links = links.withColumn("id_rna_twins", lit(1))
    link_counts = links.groupBy("siret").agg(
        F.sum("id_rna_twins").alias("associations")
    )
    linked = skew_safe_join(
        establishments.select("siren", "siret"), link_counts, "siret"
    ).distinct()
    linked = materialize(linked, "linked-sites")
    units = linked.groupBy("siren").agg(
        count("*").alias("linked"), F.max(struct("associations", "siret")).alias("main")
    )
    secondary_links = (
        skew_safe_join(linked, units, "siren")
        .filter(col("siret") != col("main.siret"))
        .join(links, "siret")
        .select("siren", "main.siret", "id_rna", "id_rna_twins")
    )
    extra_links = anti_join(secondary_links, links, ["siret", "id_rna"]).distinct()
    return units.select("siren", "linked", "main.associations").unionByName(
        extra_links.selectExpr("siren", "id_rna_twins AS associations"),
        allowMissingColumns=True,
    )


def legal_units(establishments: DataFrame, links: DataFrame) -> DataFrame:
    """Count distinct establishments (all, active, linked), départements and associations per siren.

    A link row may represent several associations, in which case ``id_rna_twins`` holds the count.
    """
    rows = require_columns(establishments, ["siren"])
    by_siret = rows.groupBy("siren", "siret").agg(
        lit(1).alias("establishments"),
        F.max((col("status") == ACTIVE_STATUS).cast("int")).alias("active"),
    )
    by_departement = rows.groupBy(
        "siren", departement(col("code_postal")).alias("place")
    ).agg(F.max(col("code_postal").isNotNull().cast("int")).alias("departements"))
    partial_counts = union_by_name(
        [
            by_siret.drop("siret"),
            by_departement.drop("place"),
            _legal_unit_link_counts(rows, links),
        ]
    )
    return partial_counts.groupBy("siren").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in partial_counts.columns[1:])
    )


def entity_labels() -> list[Column]:
    """Return display labels for a golden record's entity type, status and association id."""
    is_association = labels.association_flag(null_if_empty(col("rna")))
    return [
        labels.entity_type_label(is_association).alias("kind"),
        labels.status_label(col("status")).alias("status_label"),
        labels.rna_label(col("rna")).alias("rna_label"),
    ]


def location_labels() -> list[Column]:
    """Return display labels for a golden record's location and coordinates."""
    coordinates = (
        labels.coordinate_label(col(axis)) for axis in ("latitude", "longitude")
    )
    return [
        concat_ws(" ", "code_postal", "city").alias("place"),
        concat_ws(" / ", *coordinates).alias("gps"),
    ]


def entity_cards(golden: DataFrame) -> DataFrame:
    """Format each golden record for display in a directory listing."""
    return golden.select("siret", "name", *entity_labels(), *location_labels())


def entity_documents(golden: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Format each golden record as a nested lookup document, preceded by ``passthrough_cols``.

    Clients read the trade name from ``nom_raison_sociale``; ``enseigne`` is always null.
    """
    return golden.select(
        *passthrough_cols,
        struct(
            "siret",
            col("name").alias("nom_raison_sociale"),
            lit(None).cast("string").alias("enseigne"),
            "status",
        ).alias("identity"),
        struct(null_if_empty(col("rna")).alias("id_rna")).alias("asso_id"),
        struct(
            "code_postal",
            col("city").alias("commune"),
            "latitude",
            "longitude",
            "is_ban_validated",
        ).alias("location"),
    )
