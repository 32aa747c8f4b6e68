"""The raw HTTP request log as typed batches.

A request is routed by method and path (the query string is not part of the route), and its JSON
body is read into typed fields. Bodies are parsed once into Spark's VARIANT type, which keeps the
JSON type of every value: a field counts as a string only when the JSON value is a string, so
`"actif":"false"` and `"actif":false` stay distinguishable, and a number never passes for a name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.text import query_param

# Route templates of the API, as method, a space and the path template.
REGISTER = "POST /api/auth/register"
LOGIN = "POST /api/auth/login"
LOGOUT = "POST /api/auth/logout"
PROFILE = "GET /api/auth/profile"
HISTORY = "GET /api/auth/logs"
USER_LIST = "GET /api/users"
USER_DETAIL = "GET /api/users/{id}"
USER_UPDATE = "PUT /api/users/{id}"
USER_DELETE = "DELETE /api/users/{id}"
USER_PERMISSIONS = "GET /api/users/{id}/permissions"

# Routes behind the session check.
GUARDED_ROUTES = (LOGOUT, PROFILE, HISTORY, USER_LIST, USER_DETAIL, USER_UPDATE, USER_DELETE, USER_PERMISSIONS)

# The permission (resource, action) each guarded route needs; the others need only a session.
ROUTE_PERMISSIONS = {
    USER_LIST: ("users", "read"),
    USER_DETAIL: ("users", "read"),
    USER_UPDATE: ("users", "write"),
    USER_DELETE: ("users", "delete"),
}

_ITEM = "^/api/users/[^/]+\\z"
_ITEM_PERMISSIONS = "^/api/users/[^/]+/permissions\\z"


def path_part() -> Column:
    return F.substring_index(F.col("path"), "?", 1)


def query_part() -> Column:
    return F.when(F.instr(F.col("path"), "?") > 0, F.substring(F.col("path"), F.instr(F.col("path"), "?") + 1, 1 << 30))


def route_of() -> Column:
    """The route template of a request, NULL for unknown paths, `/health` and `/`."""
    m, p = F.col("method"), path_part()
    fixed = [
        ("POST", "/api/auth/register", REGISTER),
        ("POST", "/api/auth/login", LOGIN),
        ("POST", "/api/auth/logout", LOGOUT),
        ("GET", "/api/auth/profile", PROFILE),
        ("GET", "/api/auth/logs", HISTORY),
        ("GET", "/api/users", USER_LIST),
    ]
    expr = None
    for method, path, route in fixed:
        cond = (m == method) & (p == path)
        expr = F.when(cond, route) if expr is None else expr.when(cond, route)
    expr = (
        expr.when((m == "GET") & p.rlike(_ITEM_PERMISSIONS), USER_PERMISSIONS)
        .when((m == "GET") & p.rlike(_ITEM), USER_DETAIL)
        .when((m == "PUT") & p.rlike(_ITEM), USER_UPDATE)
        .when((m == "DELETE") & p.rlike(_ITEM), USER_DELETE)
    )
    return expr


def id_text_of() -> Column:
    """The `{id}` segment of a user route, as sent."""
    return F.regexp_extract(path_part(), "^/api/users/([^/]+)", 1)


def with_routes(requests: DataFrame) -> DataFrame:
    """Adds `route`, `id_text` (user routes only) and the permission the route needs."""
    out = requests.withColumn("route", route_of())
    needs_id = F.col("route").isin(USER_DETAIL, USER_UPDATE, USER_DELETE, USER_PERMISSIONS)
    resource = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for route, (res, act) in ROUTE_PERMISSIONS.items():
        resource = F.when(F.col("route") == route, F.lit(res)).otherwise(resource)
        action = F.when(F.col("route") == route, F.lit(act)).otherwise(action)
    return out.withColumns(
        {
            "id_text": F.when(needs_id, id_text_of()),
            "resource": resource,
            "action": action,
        }
    )


def on_routes(*routes: str) -> Column:
    """True for requests of the given routes.

    The plain conditions on the method and the start of the path say nothing new, but unlike the route they reach the
    Parquet scan.
    """
    methods = sorted({route.split(" ")[0] for route in routes})
    starts = sorted({route.split(" ")[1].split("{")[0] for route in routes})
    start = reduce(lambda a, b: a | b, [F.col("path").startswith(s) for s in starts])
    return F.col("method").isin(*methods) & start & route_of().isin(*routes)


def routed(requests: DataFrame, *routes: str) -> DataFrame:
    """The requests of the given routes, with their route columns."""
    return with_routes(requests.filter(on_routes(*routes)))


def page_params(requests: DataFrame) -> DataFrame:
    """Adds the raw `page_raw` and `limit_raw` query values of a request."""
    q = query_part()
    return requests.withColumns({"page_raw": query_param(q, "page"), "limit_raw": query_param(q, "limit")})


# ---- JSON bodies ---------------------------------------------------------------------------------


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def json_string(v: Column, key: str) -> Column:
    """The value of `key` when it is a JSON string, else NULL (absent, null, number, object...)."""
    f = _field(v, key)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def json_kind(v: Column, key: str) -> Column:
    """The JSON type of a field: STRING, BOOLEAN, VOID (null), BIGINT, OBJECT<...>; NULL when absent."""
    return F.schema_of_variant(_field(v, key))


def json_flag(v: Column, key: str) -> Column:
    """A JSON boolean, or the text true or false in any case read as that boolean; else NULL."""
    f = _field(v, key)
    kind = F.schema_of_variant(f)
    text = F.lower(F.variant_get(f, "$", "string"))
    return (
        F.when(kind == "BOOLEAN", F.variant_get(f, "$", "boolean"))
        .when((kind == "STRING") & (text == "true"), F.lit(True))
        .when((kind == "STRING") & (text == "false"), F.lit(False))
    )


def parsed_body(body: Column) -> Column:
    """The body as VARIANT, NULL when it is not one JSON value and nothing else.

    The parser stops after the first value, so the body is read as the first of exactly two elements of an array.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n,0]"))).cast("array<variant>")
    pairs = F.filter(F.array(elements), lambda found: F.size(found) == 2)
    return F.get(F.get(pairs, F.lit(0)), F.lit(0))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def with_body(requests: DataFrame) -> DataFrame:
    """Adds `malformed` and the typed body fields of the register, login and update routes.

    `has_*` columns tell whether the key is present (even as null), which decides whether a
    column default applies; `actif_kind` keeps the JSON type of `actif` for validation.
    """
    # An object that repeats a key is still an object: the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = parsed_body(F.col("body"))
    staged = requests.withColumn("_v", v)
    v = F.col("_v")
    ok = is_json_object(v)
    fields = {
        "malformed": ~ok,
        "email": F.when(ok, json_string(v, "email")),
        "password": F.when(ok, json_string(v, "password")),
        "last_name": F.when(ok, json_string(v, "nom")),
        "first_name": F.when(ok, json_string(v, "prenom")),
        "is_active": F.when(ok, json_flag(v, "actif")),
        "nom_kind": F.when(ok, json_kind(v, "nom")),
        "prenom_kind": F.when(ok, json_kind(v, "prenom")),
        "actif_kind": F.when(ok, json_kind(v, "actif")),
        "actif_text": F.when(ok & (json_kind(v, "actif") == "STRING"), F.lower(F.variant_get(_field(v, "actif"), "$", "string"))),
    }
    return staged.withColumns(fields).drop("_v")


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Typed fields of every register, login and update request; malformed bodies flagged."""
    short = F.when(F.col("route") == REGISTER, "register").when(F.col("route") == LOGIN, "login").otherwise("update")
    return (
        with_body(routed(requests, REGISTER, LOGIN, USER_UPDATE))
        .withColumn("route", short)
        .select("request_id", "route", "malformed", "email", "password", "last_name", "first_name", "is_active")
    )
