"""Motor-racing analytics over the API's JSON objects (``racing_api_objects``).

Every report reads the raw object table, parses each payload once and
aggregates with partial (map-side) aggregation, so a session that holds a
large share of all objects never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeingest.functions import jsonfields as J
from lakeingest.functions.time import iso_to_utc_ntz
from lakeingest.operators import racing as R
from lakeingest.operators.timeline import as_of_join
from lakeingest.session import Scratch
from lakeingest.sources.tables import read_table

API = "racing_api_objects"

# Telemetry values of the drag-reduction flap that mean "open".
DRS_OPEN = (10, 12, 14)

# Bucket width used to join telemetry samples to the laps they fall in.
LAP_JOIN_BUCKET_SECONDS = 60


def _api(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API)


def _share(num, den):
    return F.when(den > 0, num / den)


# --- laps ------------------------------------------------------------------

def lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed lap table with sector times and pit-out flags."""
    return R.lap_table(_api(spark, root))


def _valid_laps(spark: SparkSession, root: str) -> DataFrame:
    return lap_times(spark, root).filter(
        F.col("driver_number").isNotNull() & F.col("lap_duration").isNotNull() & ~F.coalesce(F.col("is_pit_out_lap"), F.lit(False))
    )


def fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's fastest valid lap per session, ranked within the session."""
    laps = _valid_laps(spark, root).filter(F.col("lap_duration") > 0)
    best = laps.groupBy("session_key", "driver_number").agg(
        F.min(F.struct("lap_duration", F.col("lap_number").isNull().alias("nl"), "lap_number")).alias("b")
    )
    per_driver = best.select("session_key", "driver_number", F.col("b.lap_duration").alias("best_lap"), F.col("b.lap_number").alias("lap_number"))
    w = Window.partitionBy("session_key").orderBy("best_lap")
    return per_driver.withColumn("rank", F.rank().over(w).cast("int"))


def lap_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, best and worst valid lap per driver and session."""
    d = F.col("lap_duration")
    return _valid_laps(spark, root).groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("n_laps"), F.avg(d).alias("mean_lap"), F.stddev_samp(d).alias("std_lap"),
        F.min(d).alias("min_lap"), F.max(d).alias("max_lap"),
    )


def sector_bests(spark: SparkSession, root: str) -> DataFrame:
    """Best time of each sector per driver and session, and the ideal lap they add up to."""
    laps = lap_times(spark, root).filter(F.col("driver_number").isNotNull())
    out = laps.groupBy("session_key", "driver_number").agg(
        *[F.min(f"duration_sector_{i}").alias(f"best_s{i}") for i in (1, 2, 3)]
    )
    return out.withColumn("ideal_lap", F.col("best_s1") + F.col("best_s2") + F.col("best_s3"))


def lap_speed_profile(spark: SparkSession, root: str, bucket_seconds: int = LAP_JOIN_BUCKET_SECONDS) -> DataFrame:
    """Each lap's telemetry sample count and top speed.

    A sample belongs to a lap of its session and driver when
    ``date_start <= date < date_start + lap_duration``. The range join is an
    equi-join on ``(session, driver, time bucket)``: each lap is listed once
    per bucket it overlaps and each sample falls in exactly one bucket, so no
    group ever pairs all laps with all samples.
    """
    api = _api(spark, root)
    keys = ["session_key", "driver_number", "lap_number", "date_start", "lap_duration"]
    laps = (
        R.lap_table(api).select(*keys).dropna(subset=keys).filter(F.col("lap_duration") > 0).distinct()
    )
    start = F.unix_micros(F.col("date_start").cast("timestamp"))
    end = start + F.round(F.col("lap_duration") * 1_000_000).cast("bigint")
    width = bucket_seconds * 1_000_000
    lap_buckets = laps.withColumns({"__s": start, "__e": end}).select(
        *keys, "__s", "__e", F.explode(F.sequence(F.floor(F.col("__s") / width), F.floor((F.col("__e") - 1) / width))).alias("__b")
    )
    samples = R.car_samples(api).filter(F.col("date").isNotNull()).select(
        "session_key", "driver_number", "speed", F.unix_micros(F.col("date").cast("timestamp")).alias("__t")
    ).withColumn("__b", F.floor(F.col("__t") / width))
    in_lap = (
        (lap_buckets["session_key"] == samples["session_key"])
        & (lap_buckets["driver_number"] == samples["driver_number"])
        & (lap_buckets["__b"] == samples["__b"])
        & (samples["__t"] >= lap_buckets["__s"])
        & (samples["__t"] < lap_buckets["__e"])
    )
    hits = lap_buckets.join(samples, in_lap, "left").select(*[lap_buckets[k] for k in keys], samples["__t"], samples["speed"])
    return hits.groupBy(*keys).agg(
        F.count("__t").alias("n_samples"), F.max("speed").cast("int").alias("max_speed")
    )


def telemetry_on_track(spark: SparkSession, root: str) -> DataFrame:
    """Speed and brake of every telemetry sample, with the place on the circuit that the car last reported."""
    api = _api(spark, root)
    place = {"driver_number": "int", "date": "timestamp", "x": "int", "y": "int", "z": "int"}
    located = R.typed(R.endpoint_objects(api, "location"), place).dropna(subset=["session_key", "driver_number", "date", "x", "y"])
    places = located.groupBy("session_key", "driver_number", "date").agg(F.max(F.struct("x", "y", "z")).alias("p")).select(
        "session_key", "driver_number", "date", "p.*", F.col("date").alias("location_at")
    )
    samples = R.car_samples(api).select("session_key", "driver_number", "date", "speed", "brake").dropna(subset=["session_key", "date"])
    return as_of_join(samples, places, ["session_key", "driver_number"], "date", Scratch(spark, "telemetry-on-track"))


def lap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's running position at the end of every lap."""
    api = _api(spark, root)
    keys = ["session_key", "driver_number", "lap_number", "date_start", "lap_duration"]
    duration = F.make_dt_interval(secs=F.col("lap_duration").try_cast("decimal(18,6)"))
    laps = R.lap_table(api).dropna(subset=keys).where("lap_duration > 0").select(
        "session_key", "driver_number", "lap_number", "date_start", (F.col("date_start") + duration).alias("lap_end")
    ).dropna(subset=["lap_end"]).distinct()
    reports = R.typed(R.endpoint_objects(api, "position", distinct=False), {"driver_number": "int", "date": "timestamp", "position": "int"})
    positions = reports.dropna().groupBy("session_key", "driver_number", F.col("date").alias("lap_end")).agg(F.min("position").alias("position"))
    charted = as_of_join(
        laps, positions.withColumn("position_at", F.col("lap_end")), ["session_key", "driver_number"], "lap_end", Scratch(spark, "lap-chart")
    )
    return charted.select("session_key", "driver_number", "lap_number", "date_start", "lap_end", "position", "position_at")


# --- tyres, pits, results --------------------------------------------------

def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stints and laps per compound, driver and session."""
    st = R.typed(
        R.endpoint_objects(_api(spark, root), "stints"),
        {"driver_number": "int", "compound": "string", "lap_start": "int", "lap_end": "int"},
    ).filter(F.col("driver_number").isNotNull())
    laps = F.when(
        F.col("lap_start").isNotNull() & F.col("lap_end").isNotNull() & (F.col("lap_end") >= F.col("lap_start")),
        F.col("lap_end") - F.col("lap_start") + 1,
    ).otherwise(F.lit(0))
    return st.groupBy("session_key", "driver_number", F.upper(F.trim(F.col("compound"))).alias("compound")).agg(
        F.count(F.lit(1)).alias("n_stints"), F.sum(laps).cast("bigint").alias("total_laps")
    )


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pit stops per driver and session with their mean and shortest duration."""
    p = R.typed(R.endpoint_objects(_api(spark, root), "pit"), {"driver_number": "int", "pit_duration": "double"})
    return p.filter(F.col("driver_number").isNotNull()).groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("n_stops"), F.avg("pit_duration").alias("mean_pit"), F.min("pit_duration").alias("min_pit")
    )


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed session results; the gap to the leader split into seconds and laps behind."""
    objs = R.endpoint_objects(_api(spark, root), "session_result")
    v = F.col("__v")
    gap_s, laps_behind = R.gap_parts(v, "gap_to_leader")
    parsed = R.parsed(objs, ("session_key", "payload"), "session_result").select(
        "session_key", "payload",
        J.field(v, "driver_number", "int").alias("driver_number"),
        J.field(v, "position", "int").alias("position"),
        J.field(v, "number_of_laps", "int").alias("number_of_laps"),
        gap_s.alias("gap_s"), laps_behind.alias("laps_behind"),
        J.field(v, "duration", "double").alias("duration"),
        J.field(v, "dnf", "boolean").alias("dnf"), J.field(v, "dns", "boolean").alias("dns"), J.field(v, "dsq", "boolean").alias("dsq"),
    ).filter(F.col("driver_number").isNotNull())
    fields = ["position", "number_of_laps", "gap_s", "laps_behind", "duration", "dnf", "dns", "dsq"]
    order = F.struct(F.col("position").isNotNull().alias("has"), (-F.col("position")).alias("neg"), "payload", *fields)
    best = parsed.groupBy("session_key", "driver_number").agg(F.max(order).alias("b"))
    return best.select("session_key", "driver_number", *[F.col(f"b.{f}").alias(f) for f in fields])


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from the starting grid to the result, per driver and session."""
    grid = (
        R.typed(R.endpoint_objects(_api(spark, root), "starting_grid", distinct=False), {"driver_number": "int", "position": "int"})
        .filter(F.col("driver_number").isNotNull())
        .groupBy("session_key", "driver_number")
        .agg(F.min("position").alias("grid"))
    )
    finish = race_results(spark, root).select("session_key", "driver_number", F.col("position").alias("finish"))
    both = grid.join(finish, ["session_key", "driver_number"]).filter(F.col("grid").isNotNull() & F.col("finish").isNotNull())
    return both.withColumn("gained", (F.col("grid") - F.col("finish")).cast("int"))


# --- conditions and control ------------------------------------------------

def weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings, temperature ranges and means, and share of rainy readings per session."""
    w = R.typed(
        R.endpoint_objects(_api(spark, root), "weather"),
        {"air_temperature": "double", "track_temperature": "double", "rainfall": "double"},
    )
    air, track, rain = F.col("air_temperature"), F.col("track_temperature"), F.col("rainfall")
    return w.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(air).alias("air_min"), F.max(air).alias("air_max"), F.avg(air).alias("air_mean"),
        F.min(track).alias("track_min"), F.max(track).alias("track_max"), F.avg(track).alias("track_mean"),
        _share(F.count_if(rain > 0), F.count(rain)).alias("rain_share"),
    )


def race_control_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flag messages per session and flag with the first and last time shown."""
    rc = R.typed(R.endpoint_objects(_api(spark, root), "race_control"), {"category": "string", "flag": "string", "date": "timestamp"})
    return (
        rc.filter((F.col("category") == "Flag") & F.col("flag").isNotNull())
        .groupBy("session_key", "flag")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.min("date").alias("first_at"), F.max("date").alias("last_at"))
    )


def team_radio_counts(spark: SparkSession, root: str) -> DataFrame:
    """Team radio messages per driver and session with first and last message time."""
    tr = R.typed(R.endpoint_objects(_api(spark, root), "team_radio"), {"driver_number": "int", "date": "timestamp"})
    return tr.filter(F.col("driver_number").isNotNull()).groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("date").alias("first_at"), F.max("date").alias("last_at")
    )


# --- telemetry and timing --------------------------------------------------

def telemetry_speed_stats(spark: SparkSession, root: str) -> DataFrame:
    """Samples, top and mean speed, and full-throttle and braking shares per driver and session."""
    s = R.car_samples(_api(spark, root))
    thr, brk = F.col("throttle"), F.col("brake")
    return s.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("speed").cast("int").alias("max_speed"),
        F.avg("speed").alias("mean_speed"),
        _share(F.count_if(thr >= 99), F.count(thr)).alias("full_throttle_share"),
        _share(F.count_if(brk > 0), F.count(brk)).alias("brake_share"),
    )


def telemetry_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile speed per driver and session: the value at the nearest rank.

    Samples are counted per speed first, partially before the shuffle, so each group shrinks to its few hundred
    distinct speeds; ranks then come from running counts over those.
    """
    keys = ["session_key", "driver_number"]
    counts = R.car_samples(_api(spark, root)).filter(F.col("speed").isNotNull()).groupBy(*keys, "speed").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns({"n": F.sum("c").over(group), "upto": F.sum("c").over(group.orderBy("speed"))})
    at = lambda p: F.min(F.when(F.col("upto") > F.round(F.lit(p) * (F.col("n") - 1)), F.col("speed"))).cast("int")
    return ranked.groupBy(*keys, "n").agg(at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))


def drs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Share of telemetry samples with the drag-reduction flap open."""
    s = R.car_samples(_api(spark, root)).filter(F.col("drs").isNotNull())
    return s.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("n_drs"), (F.count_if(F.col("drs").isin(*DRS_OPEN)) / F.count(F.lit(1))).alias("open_share")
    )


def latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's last reported running position per session."""
    p = R.typed(
        R.endpoint_objects(_api(spark, root), "position", distinct=False),
        {"driver_number": "int", "date": "timestamp", "position": "int"},
    ).dropna(subset=["driver_number", "date", "position"])
    last = F.max(F.struct("date", (-F.col("position")).alias("neg"))).alias("m")
    return p.groupBy("session_key", "driver_number").agg(last, F.count_distinct("date", "position").alias("n_updates")).select(
        "session_key", "driver_number", (-F.col("m.neg")).cast("int").alias("position"), F.col("m.date").alias("as_of"), "n_updates"
    )


def interval_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's latest numeric gap to the leader and how often they were laps down."""
    objs = R.endpoint_objects(_api(spark, root), "intervals")
    v = F.col("__v")
    text = J.field(v, "gap_to_leader", "string")
    rows = R.parsed(objs, ("session_key",), "intervals").select(
        "session_key",
        J.field(v, "driver_number", "int").alias("driver_number"),
        iso_to_utc_ntz(J.field(v, "date", "string")).alias("date"),
        J.field(v, "gap_to_leader", "double").alias("gap"),
        (text.startswith("+") & (text.endswith("LAP") | text.endswith("LAPS"))).alias("lapped"),
    ).filter(F.col("driver_number").isNotNull() & F.col("date").isNotNull())
    last = F.max(F.when(F.col("gap").isNotNull(), F.struct("date", (-F.col("gap")).alias("neg")))).alias("m")
    return rows.groupBy("session_key", "driver_number").agg(last, F.count_if(F.col("lapped")).alias("n_lapped")).select(
        "session_key", "driver_number", (-F.col("m.neg")).alias("last_gap"), F.col("m.date").alias("last_gap_at"), "n_lapped"
    )


# --- reference tables ------------------------------------------------------

def race_meetings(spark: SparkSession, root: str) -> DataFrame:
    """Clean meetings: one row per positive meeting key, the greatest payload winning."""
    objs = _api(spark, root).filter(F.col("endpoint") == "meetings").select("param_value", "payload")
    v = F.col("__v")
    rows = R.parsed(objs, ("param_value", "payload"), "meetings").select(
        "payload",
        J.field(v, "meeting_key", "bigint").alias("meeting_key"),
        F.coalesce(J.field(v, "year", "int"), F.col("param_value").cast("int")).alias("year"),
        J.field(v, "meeting_name", "string").alias("meeting_name"),
        J.field(v, "country_name", "string").alias("country_name"),
        J.field(v, "circuit_short_name", "string").alias("circuit_short_name"),
        iso_to_utc_ntz(J.field(v, "date_start", "string")).alias("date_start"),
    ).filter(F.col("meeting_key") > 0)
    return R.greatest_payload(rows, ["meeting_key"], ["year", "meeting_name", "country_name", "circuit_short_name", "date_start"])


def race_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Clean sessions: one row per positive session key with its meeting."""
    objs = _api(spark, root).filter(F.col("endpoint") == "sessions").select("param_value", "payload")
    v = F.col("__v")
    rows = R.parsed(objs, ("param_value", "payload"), "sessions").select(
        "payload",
        J.field(v, "session_key", "bigint").alias("session_key"),
        F.coalesce(J.field(v, "meeting_key", "bigint"), F.col("param_value")).alias("meeting_key"),
        J.field(v, "session_name", "string").alias("session_name"),
        J.field(v, "session_type", "string").alias("session_type"),
        iso_to_utc_ntz(J.field(v, "date_start", "string")).alias("date_start"),
        iso_to_utc_ntz(J.field(v, "date_end", "string")).alias("date_end"),
    ).filter(F.col("session_key") > 0)
    best = R.greatest_payload(rows, ["session_key"], ["meeting_key", "session_name", "session_type", "date_start", "date_end"])
    duration = F.unix_seconds(F.col("date_end").cast("timestamp")) - F.unix_seconds(F.col("date_start").cast("timestamp"))
    return best.withColumn("duration_s", duration)


def driver_roster(spark: SparkSession, root: str) -> DataFrame:
    """Drivers per session with names and teams; the greatest payload wins per driver."""
    objs = R.endpoint_objects(_api(spark, root), "drivers", distinct=False)
    v = F.col("__v")
    rows = R.parsed(objs, ("session_key", "payload"), "drivers").select(
        "session_key", "payload",
        J.field(v, "driver_number", "int").alias("driver_number"),
        J.field(v, "full_name", "string").alias("full_name"),
        J.field(v, "name_acronym", "string").alias("name_acronym"),
        J.field(v, "team_name", "string").alias("team_name"),
    ).filter(F.col("driver_number").isNotNull())
    return R.greatest_payload(rows, ["session_key", "driver_number"], ["full_name", "name_acronym", "team_name"])


def session_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The fastest driver(s) of each session with team, best lap, session and meeting."""
    top = fastest_laps(spark, root).filter(F.col("rank") == 1).select("session_key", "driver_number", "best_lap")
    roster = driver_roster(spark, root).select("session_key", "driver_number", "full_name", "team_name")
    sessions = race_sessions(spark, root).select("session_key", "session_name", "meeting_key")
    meetings = race_meetings(spark, root).select("meeting_key", "meeting_name")
    out = top.join(roster, ["session_key", "driver_number"], "left").join(sessions, "session_key", "left").join(meetings, "meeting_key", "left")
    return out.select("session_key", "driver_number", "full_name", "team_name", "best_lap", "session_name", "meeting_key", "meeting_name")


def meeting_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Meetings with their number of sessions and races and first and last session start."""
    per_meeting = race_sessions(spark, root).groupBy("meeting_key").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("session_type") == "Race").alias("n_races"),
        F.min("date_start").alias("first_session"),
        F.max("date_start").alias("last_session"),
    )
    m = race_meetings(spark, root).select("meeting_key", "year", "meeting_name")
    return m.join(per_meeting, "meeting_key", "left").select(
        "meeting_key", "year", "meeting_name",
        F.coalesce(F.col("n_sessions"), F.lit(0)).alias("n_sessions"),
        F.coalesce(F.col("n_races"), F.lit(0)).alias("n_races"),
        "first_session", "last_session",
    )


# --- crawl sizing and key checks ---------------------------------------------

def api_endpoint_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests, objects, distinct objects, bytes and largest answer per endpoint."""
    api = _api(spark, root)
    per_object = api.groupBy("endpoint", "param_name", "param_value", "payload").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("payload")).alias("bytes")
    )
    per_request = per_object.groupBy("endpoint", "param_name", "param_value").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"), F.sum("bytes").alias("bytes")
    )
    return per_request.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("n").cast("bigint").alias("n_objects"),
        F.sum("d").cast("bigint").alias("n_distinct"),
        F.sum("bytes").cast("bigint").alias("payload_bytes"),
        F.max("n").cast("bigint").alias("max_per_request"),
    )


def parent_key_check(objs: DataFrame) -> DataFrame:
    """Whether a meeting or session object's key lets the crawl descend into it."""
    key_name = F.when(F.col("endpoint") == "meetings", F.lit("meeting_key")).otherwise(F.lit("session_key"))
    v = J.parse(F.col("payload"))
    meeting = F.try_variant_get(v, "$.meeting_key", "variant")
    session = F.try_variant_get(v, "$.session_key", "variant")
    f = F.when(F.col("endpoint") == "meetings", meeting).otherwise(session)
    t = F.schema_of_variant(f)
    text = F.when(f.isNotNull(), F.to_json(f))
    numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT")
    is_zero = numeric & (F.try_variant_get(f, "$", "double") == 0)
    is_empty = (t == "STRING") & (F.try_variant_get(f, "$", "string") == "")
    descend = f.isNotNull() & (t != "VOID") & ~F.coalesce(is_zero, F.lit(False)) & ~F.coalesce(is_empty, F.lit(False))
    return objs.select("endpoint", "param_value", "payload", key_name.alias("key_name"), text.alias("key_value"), descend.alias("descend"))


def drop_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Meeting and session objects marked by whether their key can be descended into."""
    objs = (
        _api(spark, root)
        .filter(F.col("endpoint").isin("meetings", "sessions"))
        .select("endpoint", "param_value", "payload")
        .distinct()
    )
    return parent_key_check(objs)


def stint_lap_pace(spark: SparkSession, root: str) -> DataFrame:
    """Lap pace per stint: laps run, mean and best lap, and the per-lap trend (tyre degradation).

    Valid laps (positive duration, not pit-out) are matched to stints of the
    same session and driver whose ``lap_start..lap_end`` holds the lap
    number. Each stint lists its lap numbers, clipped to the range of laps
    the driver actually has, so the match is an equi-join on
    ``(session, driver, lap_number)`` and a bogus lap range cannot blow up.
    """
    api = _api(spark, root)
    laps = _valid_laps(spark, root).filter(F.col("lap_duration") > 0).filter(F.col("lap_number").isNotNull())
    span = laps.groupBy("session_key", "driver_number").agg(F.min("lap_number").alias("lo"), F.max("lap_number").alias("hi"))
    stints = R.typed(
        R.endpoint_objects(api, "stints"),
        {"driver_number": "int", "stint_number": "int", "compound": "string", "lap_start": "int", "lap_end": "int"},
    ).filter(F.col("driver_number").isNotNull() & (F.col("lap_end") >= F.col("lap_start")))
    stints = stints.withColumn("compound", F.upper(F.trim(F.col("compound")))).distinct()
    clipped = stints.join(span, ["session_key", "driver_number"]).select(
        "session_key", "driver_number", "stint_number", "compound",
        F.greatest("lap_start", "lo").alias("a"), F.least("lap_end", "hi").alias("b"),
    ).filter(F.col("a") <= F.col("b"))
    stint_laps = clipped.select(
        "session_key", "driver_number", "stint_number", "compound", F.explode(F.sequence("a", "b")).alias("lap_number")
    )
    matched = stint_laps.join(laps.select("session_key", "driver_number", "lap_number", "lap_duration"),
                              ["session_key", "driver_number", "lap_number"])
    return matched.groupBy("session_key", "driver_number", "stint_number", "compound").agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.avg("lap_duration").alias("mean_lap"),
        F.min("lap_duration").alias("best_lap"),
        F.regr_slope("lap_duration", "lap_number").alias("pace_slope"),
    )


def bronze_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per API request: its objects, the keys they carry, and the dataset keys none of them carries.

    A dataset's key set is the union over all its objects, the columns its
    bronze files get. A request whose objects lack some of those keys shows
    field drift (renamed, dropped or optional fields) before it reaches a
    typed table. Key sets are schema-sized, so the per-request and
    per-dataset lists stay small whatever the number of objects.
    """
    api = _api(spark, root)
    req = ["endpoint", "param_name", "param_value"]
    seen = api.select(*req, F.explode(F.json_object_keys("payload")).alias("key")).distinct()
    union = seen.select("endpoint", "key").distinct().groupBy("endpoint").agg(F.collect_list("key").alias("all_keys"))
    per_req = seen.groupBy(*req).agg(F.collect_list("key").alias("keys"))
    sizes = api.groupBy(*req).agg(F.count(F.lit(1)).alias("n_objects"))
    none = F.array().cast("array<string>")
    whole = sizes.join(per_req, req, "left").join(union, "endpoint", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("keys", "all_keys")}  # requests whose objects are empty or not JSON have no keys
    )
    return whole.select(
        *req, "n_objects", F.size("keys").cast("bigint").alias("n_keys"),
        F.array_sort(F.array_except("all_keys", "keys")).alias("missing_keys"),
    )
