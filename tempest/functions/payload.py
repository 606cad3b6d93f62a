"""Weather service payloads: JSON text to typed reading fields.

The body is parsed once into a VARIANT (``try_parse_json``); each field is
then a path lookup. Parsing to VARIANT rather than ``from_json`` keeps three
states apart that the load rules need: a key that is absent, a key holding
JSON null, and a key holding a value of the wrong type.

Field rules:

* a number or a string holding a number reads as that number; decimals keep
  six places (half up), integers round half away from zero;
* strings must be JSON strings and are kept exactly;
* anything else (absent, null, empty container, other type) is NULL;
* ``rain.1h`` and ``snow.1h`` are 0 when the key is absent, NULL when null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1
# Latest epoch second a TIMESTAMP can show: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253_402_300_799
# Earliest one: 0001-01-01 00:00:00 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800

# (output column, JSON path, kind) of the 17 reading fields, in table order.
FIELDS = [
    ("city", "name", "string"),
    ("country", "sys.country", "string"),
    ("observed_at", "dt", "time"),
    ("lat", "coord.lat", "decimal"),
    ("lon", "coord.lon", "decimal"),
    ("temp_c", "main.temp", "decimal"),
    ("feels_like_c", "main.feels_like", "decimal"),
    ("pressure_hpa", "main.pressure", "int"),
    ("humidity_pct", "main.humidity", "int"),
    ("wind_speed_ms", "wind.speed", "decimal"),
    ("wind_deg", "wind.deg", "int"),
    ("cloud_pct", "clouds.all", "int"),
    ("visibility_m", "visibility", "int"),
    ("rain_1h_mm", "rain.1h", "zero_if_absent"),
    ("snow_1h_mm", "snow.1h", "zero_if_absent"),
    ("condition_main", "weather[0].main", "string"),
    ("condition_description", "weather[0].description", "string"),
]

FIELD_NAMES = [name for name, _, _ in FIELDS]
INT_FIELDS = [name for name, _, kind in FIELDS if kind == "int"]

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_path(path: str) -> str:
    """``a.b[0].c`` as a JSON path; keys that are not identifiers are quoted."""
    parts = []
    for token in path.split("."):
        name, _, index = token.partition("[")
        parts.append(f"['{name}']" if not name.isidentifier() else f".{name}")
        if index:
            parts.append(f"[{index}")
    return "$" + "".join(parts)


def parse_payload(raw_json: str = "raw_json") -> Column:
    """VARIANT of a body that is one JSON object, else NULL (bad JSON, HTML, arrays).

    The parser stops after the first value, so the body is read as the first
    of two items in an array, before its own hash. Text after the closing brace
    breaks the array, makes more items or leaves the hash out.
    """
    text = F.col(raw_json)
    mark = F.xxhash64(text)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))),
                              "$", "array<variant>")
    only = F.transform(F.array(items), lambda found: F.when(
        (F.size(found) == 2) & F.try_variant_get(F.get(found, 1), "$", "bigint").eqNullSafe(mark), F.get(found, 0)))[0]
    return F.when(text.rlike(r"^\s*\{(?s:.*)\}\s*$"), only)


def node(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when the path is absent."""
    return F.try_variant_get(v, json_path(path), "variant")


# One-letter JSON type codes computed once per field: n(umber), s(tring),
# b(oolean), o(bject), a(rray), z (JSON null), i (integer number, also "n").
def type_code(n: Column) -> Column:
    return _code(F.schema_of_variant(n))


def _code(t: Column) -> Column:
    return (F.when(t == "VOID", F.lit("z"))
            .when(t.isin(*_INTEGER_TYPES), F.lit("i"))
            .when(t.startswith("DECIMAL") | t.isin("FLOAT", "DOUBLE"), F.lit("n"))
            .when(t == "STRING", F.lit("s"))
            .when(t == "BOOLEAN", F.lit("b"))
            .when(t.startswith("OBJECT"), F.lit("o"))
            .when(t.startswith("ARRAY"), F.lit("a")))


def _numeric(n: Column, t: Column, sql_type: str) -> Column:
    return F.when(t.isin("i", "n", "s"), F.try_variant_get(n, "$", sql_type))


def _rounded_int(n: Column, t: Column) -> Column:
    """Integer field as a whole decimal, rounded half away from zero (may exceed INT)."""
    return F.round(_numeric(n, t, "decimal(38,6)"), 0)


def int_out_of_range(n: Column, t: Column, rounded: Column) -> Column:
    """A number (or numeric string) whose rounded value does not fit a 32-bit INT.

    ``rounded`` is the field's rounded decimal; only when that overflowed
    too (beyond 10^32) is the value read again as a double. "NaN" and
    "Infinity" are no numbers in JSON and so not out of range.
    """
    return (F.when(rounded.isNotNull(), ~rounded.between(INT_MIN, INT_MAX))
            .when(t.isin("i", "n", "s"), F.abs(_numeric(n, t, "double")).between(2.0 ** 31, 1.7e308))
            .otherwise(F.lit(False)))


def field_value(n: Column, t: Column, kind: str, rounded: Column | None = None) -> Column:
    """Value of one field from its node ``n`` and the node's type name ``t``."""
    if kind == "string":
        return F.when(t == "s", F.try_variant_get(n, "$", "string"))
    if kind == "decimal":
        return _numeric(n, t, "decimal(18,6)")
    if kind == "int":
        r = _rounded_int(n, t) if rounded is None else rounded
        return F.when(r.between(INT_MIN, INT_MAX), r.cast("int"))
    if kind == "time":
        seconds = _numeric(n, t, "decimal(38,6)")
        in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
        micros = F.when(in_range, (seconds * 1_000_000).cast("long"))
        return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if kind == "zero_if_absent":
        return F.when(n.isNull(), F.lit(0).cast("decimal(18,6)")) \
            .otherwise(_numeric(n, t, "decimal(18,6)"))
    raise ValueError(kind)


def _node_schema() -> str:
    """A struct type mirroring the read paths, with VARIANT leaves."""
    tree: dict = {}
    for _, path, _ in FIELDS:
        cur = tree
        parts = path.replace("[0]", "").split(".")
        for p in parts[:-1]:
            cur = cur.setdefault(p, {})
        cur[parts[-1]] = None

    def render(d: dict) -> str:
        items = []
        for k, sub in d.items():
            typ = "variant" if sub is None else render(sub)
            if k == "weather":
                typ = f"array<{typ}>"
            items.append(f"`{k}`: {typ}")
        return "struct<" + ", ".join(items) + ">"

    return render(tree)


def nodes_column(v: Column) -> Column:
    """All read paths of a body in one struct with VARIANT leaves.

    One cast pulls every path in a single pass; a container of the wrong
    kind (``main`` as a string, ``weather`` as an object) leaves only its
    own fields NULL.
    """
    return F.try_variant_get(v, "$", _node_schema())


def node_at(nodes: Column, i: int) -> Column:
    """The node of field ``i`` inside ``nodes_column``."""
    col = nodes
    for part in FIELDS[i][1].split("."):
        name, _, index = part.partition("[")
        col = col.getField(name)
        if index:
            col = F.get(col, int(index.rstrip("]")))
    return col


def types_column(nodes: Column) -> Column:
    """Type codes of every field's node, as one array (index = field order)."""
    found = F.array(*[node_at(nodes, i) for i in range(len(FIELDS))])
    return F.transform(F.transform(found, lambda n: F.schema_of_variant(n)), _code)


INT_INDEXES = [i for i, (_, _, kind) in enumerate(FIELDS) if kind == "int"]


def rounded_column(nodes: Column, types: Column) -> Column:
    """Each integer field as a rounded decimal, before the range check, as one array."""
    return F.zip_with(F.array(*[node_at(nodes, i) for i in INT_INDEXES]),
                      F.array(*[types[i] for i in INT_INDEXES]), _rounded_int)


def value_columns(nodes: Column, types: Column, rounded: Column) -> list[Column]:
    """The 17 reading fields, named and typed as in the readings table.

    ``rounded`` comes from ``rounded_column``.
    """
    return [field_value(node_at(nodes, i), types[i], kind,
                        rounded[INT_INDEXES.index(i)] if kind == "int" else None).alias(name)
            for i, (name, _, kind) in enumerate(FIELDS)]


def reject_reason(v: Column, nodes: Column, types: Column, rounded: Column) -> Column:
    """The first reason a payload cannot become a reading, NULL when it can.

    ``v`` is the parsed body (NULL when it is not a JSON object), ``nodes``,
    ``types`` and ``rounded`` come from ``nodes_column``, ``types_column`` and
    ``rounded_column``, and the flattened fields from ``value_columns`` are
    expected as columns.
    """
    idx = {name: i for i, (name, _, _) in enumerate(FIELDS)}
    n = lambda name: node_at(nodes, idx[name])
    t = lambda name: types[idx[name]]
    # Integers beyond 64 bits are stored as decimals without places, and beyond 38 digits as doubles.
    dt_value = F.try_variant_get(n("observed_at"), "$", "double")
    whole = (t("observed_at") == "i") | (t("observed_at") == "n") & (
        F.schema_of_variant(n("observed_at")).endswith(",0)") | (F.abs(dt_value) >= 1e38))
    name_text = F.col("city")
    # A field's type is NULL where the field is absent.
    unread = F.array(*[F.col(name).isNull() for name in FIELD_NAMES])
    bad_type = F.exists(F.zip_with(types, unread, lambda t, no_value: (t != "z") & no_value),
                        lambda bad: F.coalesce(bad, F.lit(False)))
    out_of_range = F.lit(False)
    for k, i in enumerate(INT_INDEXES):
        out_of_range = out_of_range | int_out_of_range(node_at(nodes, i), types[i], rounded[k])
    return (F.when(v.isNull(), F.lit("bad_json"))
            .when(~F.coalesce(whole, F.lit(False)), F.lit("missing_time"))
            .when(dt_value > MAX_EPOCH_SECONDS, F.lit("bad_time"))
            .when(n("city").isNull() | (t("city") == "z")
                  | (F.coalesce(F.trim(name_text), F.lit("x")) == ""), F.lit("missing_city"))
            .when(F.length(F.rtrim(name_text)) > 50, F.lit("city_too_long"))
            .when(F.length(F.col("country")) > 5, F.lit("country_too_long"))
            .when(out_of_range, F.lit("out_of_range"))
            .when(bad_type, F.lit("bad_type")))


def requested_name(doc_id: str = "doc_id") -> Column:
    """The requested city: the part of ``doc_id`` before its last ``_``."""
    d = F.col(doc_id)
    return F.when(d.contains("_"), F.regexp_extract(d, r"(?s)^(.*)_[^_]*$", 1)).otherwise(d)


def doc_id_day(doc_id: str = "doc_id") -> Column:
    """Observation day encoded in a doc_id (its epoch-seconds suffix), NULL when unreadable.

    Every version of a document shares its doc_id, so this day is a stable
    partition for staged documents.
    """
    suffix = F.regexp_extract(F.col(doc_id), r"_(-?\d{1,11})$", 1)
    seconds = F.when(suffix != "", suffix.cast("long"))
    ok = seconds.between(0, MAX_EPOCH_SECONDS)
    return F.when(ok, F.to_date(F.timestamp_add("SECOND", seconds,
                                                 F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))))


def http_status(v: Column) -> Column:
    """Top-level ``cod`` read as text ('404' whether number or string), NULL when absent."""
    n = node(v, "cod")
    return F.when(n.isNotNull() & (F.schema_of_variant(n) != "VOID"),
                  F.try_variant_get(n, "$", "string"))
