"""Shared DuckDB SQL fragments. Each helper returns a parenthesised subquery or an expression.

The SQL favours readability over performance and is implemented independently of the Spark code.
"""

USABLE_READINGS = (
    "(FROM telemetry_readings WHERE driver_id IS NOT NULL AND isfinite(speed))"
)
IS_STORED_ALERT = "coalesce(isfinite(anomaly_score) AND anomaly_score < -0.05, false)"

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
# Non-standard JSON that DuckDB's parser accepts outside strings: trailing commas, NaN and Infinity.
_NONSTANDARD_JSON_PATTERN = r"(?i),\s*[\]}]|nan|inf"
_IS_INTEGER = "regexp_full_match(token, '-?[0-9]+')"
_FIELD_READERS = {
    "text": "CASE WHEN type = 'VARCHAR' THEN text END",
    "name": f"CASE WHEN type = 'VARCHAR' OR {_IS_INTEGER} THEN text END",
    "int": f"CASE WHEN {_IS_INTEGER} THEN TRY_CAST(token AS INTEGER) END",
    "long": f"CASE WHEN {_IS_INTEGER} THEN TRY_CAST(token AS BIGINT) END",
    "number": "CASE WHEN isfinite(TRY_CAST(token AS DOUBLE)) THEN TRY_CAST(token AS DOUBLE) END",
}


def utc_day(millis: str) -> str:
    return f"epoch_ms({millis})::DATE"


def floor_to_minute(millis: str) -> str:
    return f"({millis} - ({millis} % 60000 + 60000) % 60000)"


def finite_or(value: str, default: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} ELSE {default} END"


def has_position(prefix: str = "") -> str:
    """Return a predicate that checks for valid coordinates.

    `isfinite` is needed because DuckDB can skip a range filter based on file statistics,
    which exclude NaN.
    """
    lat, lon = f"{prefix}lat", f"{prefix}lon"
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 AND isfinite({lat} + {lon}))"


def distance_km(a: str, b: str) -> str:
    """Return the haversine distance between the `lat`/`lon` columns prefixed by `a` and `b`."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({b}lat - {a}lat) / 2), 2) + cos(radians({a}lat)) * cos(radians({b}lat))
        * pow(sin(radians({b}lon - {a}lon) / 2), 2))))"""


def json_objects(messages: str) -> str:
    """Filter to messages whose payload is exactly one strictly valid JSON object."""
    return f"""(
        FROM {messages}
        WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END
          AND NOT regexp_matches(
              regexp_replace(msg_value, '{_JSON_STRING_PATTERN}', '""', 'g'), '{_NONSTANDARD_JSON_PATTERN}'))"""


def json_members(messages: str) -> str:
    """Explode `json_objects` by top-level key, keeping the last value of a duplicate key."""
    return f"""(
        SELECT seq, broker_ms, e.key, e.type, e.value::VARCHAR AS token, e.value ->> '$' AS text
        FROM {json_objects(messages)} o, json_each(o.msg_value) e
        QUALIFY row_number() OVER (PARTITION BY seq, e.key ORDER BY e.id DESC) = 1)"""


def decode_payload_fields(messages: str, **field_types: str) -> str:
    """Add the given payload fields to every message, as null if missing or of the wrong type."""
    columns = ", ".join(
        f"""max({_FIELD_READERS[field_type]}) FILTER (key = '{name}') AS "{name}" """
        for name, field_type in field_types.items()
    )
    return f"""(
        FROM {messages}
        LEFT JOIN (SELECT seq, {columns} FROM {json_members(messages)} GROUP BY seq) USING (seq))"""


def with_validity_interval(records: str, key: str, time: str = "timestamp_ms") -> str:
    """Add `until`, the last millisecond before the next record with the same key."""
    return f"""(
        SELECT *, coalesce(lead({time}) OVER (PARTITION BY {key} ORDER BY {time}, seq) - 1,
                           9223372036854775807) AS until
        FROM {records})"""


def with_weather(
    readings: str,
    weather: str = "weather_readings",
    time: str = "timestamp_ms",
    key: str = "track",
) -> str:
    """As-of join each reading to the latest weather record for its `key` at or before `time`."""
    keyed_weather = (
        f"(SELECT *, {key} AS join_key FROM {weather} WHERE track IS NOT NULL)"
    )
    return f"""(
        SELECT r.* EXCLUDE (join_key), w.seq AS weather_seq, w.timestamp_ms AS weather_ms,
               w.rain_intensity AS measured_rain,
               {finite_or("w.temperature", "25.0")} AS temperature,
               {finite_or("w.rain_intensity", "0.0")} AS rain_intensity
        FROM (SELECT *, {key} AS join_key FROM {readings}) r
        LEFT JOIN {with_validity_interval(keyed_weather, "join_key", time)} w
          ON r.join_key = w.join_key AND r.{time} BETWEEN w.{time} AND w.until)"""


def traverse_trees(trees: str, samples: str) -> str:
    """Find the `leaf` and its depth (`steps`) for each tree and distinct feature vector `x`."""
    return f"""(
        WITH RECURSIVE
        flat AS (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
            FROM {trees}),
        walk AS (
            SELECT x, tree_id, node, 0 AS steps
            FROM (SELECT DISTINCT x, 0 AS place FROM {samples}) JOIN flat USING (place)
            UNION ALL
            SELECT x, w.tree_id, f.node, steps + 1
            FROM walk w JOIN flat f ON f.tree_id = w.tree_id AND f.place = CASE
                WHEN x[w.node.feature + 1] <= w.node.threshold THEN w.node.left_child
                ELSE w.node.right_child END)
        SELECT x, tree_id, node AS leaf, steps FROM walk WHERE node.feature IS NULL)"""


def features(
    speed: str = "speed",
    rpm: str = "13000",
    temperature: str = "temperature",
    rain: str = "rain_intensity",
) -> str:
    return f"[{speed}, {rpm}, {temperature}, {rain}]::DOUBLE[]"


def with_anomaly_score(
    relation: str, features_expr: str = features(), name: str = "anomaly_score"
) -> str:
    def expected_path_length(n: str) -> str:
        return f"""CASE WHEN {n} <= 1 THEN 0 WHEN {n} = 2 THEN 1
                   ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"""

    mean_path_length = f"avg(steps + {expected_path_length('leaf.n_rows')})"
    offset = "(SELECT max(score_offset) FROM anomaly_trees)"
    score = f"-pow(2, -{mean_path_length} / {expected_path_length('256')}) - {offset}"
    return _with_tree_aggregate(relation, features_expr, "anomaly_trees", score, name)


def with_predicted_wear(
    relation: str, features_expr: str = features(), name: str = "tire_health"
) -> str:
    return _with_tree_aggregate(
        relation, features_expr, "wear_trees", "sum(leaf.leaf_value)", name
    )


def _with_tree_aggregate(
    relation: str, features_expr: str, trees: str, aggregate: str, name: str
) -> str:
    return f"""(
        WITH {name}_points AS MATERIALIZED (SELECT *, {features_expr} AS x FROM {relation})
        SELECT * EXCLUDE (x) FROM {name}_points JOIN (
            SELECT x, {aggregate} AS {name}
            FROM {traverse_trees(trees, f"{name}_points")} GROUP BY x) USING (x))"""


_TELEMETRY_FIELDS = decode_payload_fields(
    "telemetry_messages",
    driver_id="name",
    track="text",
    timestamp="long",
    speed="number",
    rpm="int",
    lat="number",
    lon="number",
)
_WEATHER_FIELDS = decode_payload_fields(
    "weather_messages",
    track="text",
    timestamp="long",
    temperature="number",
    rain_intensity="number",
)
_PIT_STOP_FIELDS = decode_payload_fields(
    "pitstop_messages",
    driver_id="name",
    timestamp="long",
    pit_duration="number",
    tire="text",
)
_SELECT_WITH_TIMESTAMP = 'SELECT *, coalesce("timestamp", broker_ms) AS timestamp_ms'

DECODED_TELEMETRY = f"""(
    {_SELECT_WITH_TIMESTAMP}, driver_id IS NOT NULL AND speed IS NOT NULL AS valid FROM {_TELEMETRY_FIELDS})"""
DECODED_WEATHER = f"""(
    {_SELECT_WITH_TIMESTAMP}, track IS NOT NULL AND "timestamp" IS NOT NULL AS valid FROM {_WEATHER_FIELDS})"""
DECODED_PIT_STOPS = f"({_SELECT_WITH_TIMESTAMP}, driver_id IS NOT NULL AS valid FROM {_PIT_STOP_FIELDS})"

SCORABLE_READINGS = with_weather("(FROM telemetry_readings WHERE isfinite(speed))")

CURRENT_START_LINES = f"""(
    FROM start_lines WHERE track IS NOT NULL AND {has_position("a_")} AND {has_position("b_")}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY track))"""
