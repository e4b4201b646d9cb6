"""Hazard feeds: paged alert FeatureCollections and tab-separated gauge listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.numbers import parse_number
from quarry.functions.text import strip
from quarry.operators.spatial import points_in_areas
from quarry.sinks.geojson import feature_json

ALERT_FIELDS = ["event", "severity", "urgency", "certainty", "status", "sent", "effective", "expires",
                "areaDesc", "headline", "description"]
# Alert text searched by the keyword filter (the description is not searched).
SEARCH_FIELDS = ["event", "headline", "areaDesc"]
FORMAT_FIELD = r"^\d+[A-Za-z]$"


def flatten_alerts(pages: DataFrame, keep_raw: bool = False, keep_payload: bool = False) -> DataFrame:
    """One row per alert: every feature of a FeatureCollection (numbered
    from 1), a lone Feature (1), or an already flat record (0).

    ``id`` is ``properties.id`` unless null or empty, else the feature id;
    ``geometry`` is the geometry as JSON text.  With ``keep_raw`` the
    feature's own JSON is kept as ``_raw``, with ``keep_payload`` the page's as ``payload``.
    """
    # Parse once per page and fix the page kind before exploding, so that no
    # expression above the explode goes back to the page text.
    own = ["location", "slice_start", "page_no", *(["payload"] if keep_payload else [])]
    parsed = pages.select(*own, J.parse(F.col("payload")).alias("_v"))
    v = F.col("_v")
    kind = J.string_field(v, "$.type")
    feats = F.when(kind == "FeatureCollection", F.coalesce(J.elements(v, "$.features"), F.array().cast("array<variant>"))) \
        .when(v.isNotNull(), F.array(v))
    offset = F.when(kind.isin("FeatureCollection", "Feature"), 1).otherwise(0)
    staged = parsed.select(*own, offset.alias("_off"), kind.alias("_kind"),
                           feats.alias("_feats"))
    rows = staged.select(*own, "_off", "_kind", F.posexplode("_feats").alias("_pos", "f"))
    f = F.col("f")
    is_feature = F.col("_kind").isin("FeatureCollection", "Feature")
    props = F.when(is_feature, J.field(f, "$.properties")).otherwise(f)
    pid = J.string_field(props, "$.id")
    fid = J.string_field(f, "$.id")
    geom = J.field(f, "$.geometry")
    # A flat record may already hold its geometry as GeoJSON text.
    geom_text = J.text(geom)
    cols = [F.when(F.col("_kind") == "FeatureCollection", F.col("_pos") + 1).otherwise(F.col("_off"))
            .cast("int").alias("feature_no"),
            F.when(is_feature, F.coalesce(F.when(pid != "", pid), fid)).otherwise(pid).alias("id")]
    cols += [J.string_field(props, J.key_path(k)).alias(k) for k in ALERT_FIELDS]
    cols.append(geom_text.alias("geometry"))
    if keep_raw:
        cols.append(F.when(is_feature, F.to_json(f)).alias("_raw"))
    return rows.select(*own, *cols)


def keyword_filter(alerts: DataFrame, pattern: str | None = "flood") -> DataFrame:
    """Alerts whose event, headline and area text (joined by spaces, nulls as
    empty) match ``pattern`` ignoring case; an empty pattern keeps all."""
    if not pattern:
        return alerts
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in SEARCH_FIELDS])
    return alerts.filter(text.rlike(f"(?iu){pattern}"))


def keywords_pattern(keywords: list[str]) -> str:
    """A keyword list joined as regular-expression alternatives (unescaped)."""
    return "|".join(keywords)


def gauges_under_alerts(alerts: DataFrame, sites: DataFrame) -> DataFrame:
    """``site_no``, ``alert_id`` and the alert's ``events`` for every gauge inside an alert's area.

    Alerts without id count as one with a null id.  Repeated alerts and gauges add nothing.
    """
    areas = alerts.select(F.nullif("id", F.lit("")).alias("alert_id"), "event", "geometry").distinct()
    inside = points_in_areas(sites.select("site_no", "lon", "lat").distinct(), areas)
    return inside.groupBy("site_no", "alert_id").agg(F.array_sort(F.collect_set("event")).alias("events"))


def alert_features(alerts: DataFrame) -> DataFrame:
    """The GeoJSON Feature text of every alert: the raw feature when there is
    one, else a Feature built from the flat fields."""
    built = feature_json(F.col("geometry"), F.struct("id", *ALERT_FIELDS))
    raw = F.col("_raw") if "_raw" in alerts.columns else F.lit(None).cast("string")
    return alerts.select(F.coalesce(raw, built).alias("feature"))


def gauge_sites(lines: DataFrame, bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Site rows of tab-separated gauge listings with valid coordinates.

    Per file: ``#`` comments and blank lines are skipped; the first line
    containing ``site_no`` is the header; a following format row (every
    field digits then one letter) is skipped; data lines keep empty fields and
    must have the header's field count.  ``bbox`` = (min lon, min lat,
    max lon, max lat), edges included.
    """
    cand = lines.filter(~F.col("line").startswith("#") & (strip(F.col("line")) != ""))
    header_no = cand.filter(F.col("line").contains("site_no")).groupBy("file_name").agg(
        F.min("line_no").alias("_h"))
    headers = (cand.join(header_no, "file_name")
               .withColumn("_after", F.col("line_no") > F.col("_h")))
    nxt = headers.filter("_after").groupBy("file_name").agg(F.min("line_no").alias("_next"))
    hdr = headers.filter(F.col("line_no") == F.col("_h")).select(
        "file_name", "_h", F.split("line", "\t", -1).alias("_names"))
    data = headers.filter("_after").join(hdr.drop("_h"), "file_name").join(nxt, "file_name", "left")
    fields = F.split("line", "\t", -1)
    is_format = (F.col("line_no") == F.col("_next")) & F.forall(fields, lambda x: x.rlike(FORMAT_FIELD))
    data = data.withColumn("_f", fields).filter(~is_format & (F.size("_f") == F.size("_names")))

    def get(name: str):
        return F.get("_f", (F.array_position("_names", name) - 1).cast("int"))  # null without that column

    out = data.select("file_name", "line_no", get("site_no").alias("site_no"), get("station_nm").alias("station_nm"),
                      parse_number(get("dec_long_va")).alias("lon"), parse_number(get("dec_lat_va")).alias("lat"),
                      "_names", "_f")
    out = out.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    if bbox is not None:
        lo_x, lo_y, hi_x, hi_y = bbox
        out = out.filter(F.col("lon").between(lo_x, hi_x) & F.col("lat").between(lo_y, hi_y))
    return out


def gauge_features(sites: DataFrame) -> DataFrame:
    """Point Features ``[lon, lat]`` with every field of the line as a property."""
    geom = F.to_json(F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")))
    props = F.map_from_arrays("_names", "_f")
    return sites.select(feature_json(geom, props).alias("feature"))
