"""Finding credentials, also those whose parts stand apart.

Some spans give themselves away: a value assigned to ``password`` or ``token``, an
access key with a known prefix, a long hexadecimal number. Others are weak: a user
name, a random-looking string or a server's address is harmless alone. Every
candidate has a role: it identifies an account, it is a secret, or it names an
endpoint. Weak candidates are reported only when complementary parts stand close by
in the same scope, a passage between blank lines.

The parts of a document are joined by their intervals: sorted by position, each
part meets only the nearest one of every role on either side, so a text full of
candidates costs a sort and no list of pairs. Everything is built from SQL
functions, and only positions are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
# Kinds in their order of report: pattern, the group whose length counts, its least length, role, and whether it needs other parts.
KINDS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)" + ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 2, 6, "secret", False),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier", False),
    "hex": (r"[0-9a-f]{24,}+", 0, 24, "secret", False),
    "account": (r"(?i)\b(?:user(?:_?name)?|login|account|client_?id|key_?id)" + ASSIGNED + r"([A-Za-z0-9@_.-]+)", 1, 3, "identifier", True),
    "opaque": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+=*+"
        r"|\b(?i:pwd|pass(?:phrase|code)?|private_?key)" + ASSIGNED + r"[A-Za-z0-9+/_.=!@#$%^&*-]{6,}+",
        0, 6, "secret", True,
    ),
    "endpoint": (r"(?i)\b[a-z][a-z0-9]{1,15}://[^\s\"'<>]++|\b(?:host(?:name)?|server|endpoint)" + ASSIGNED + r"[a-z0-9.:/-]{4,}+", 0, 4, "endpoint", True),
}
# A text with a match holds one of these in lower case, which is faster to look for than the pattern.
HINTS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "account": ["user", "login", "account", "client", "key"],
    "endpoint": ["://", "host", "server", "endpoint"],
}
SCOPE_END = r"\n[ \t\r]*\n"
BASE_KINDS = [name for name, kind in KINDS.items() if not kind[4]]


def _matches(text: Column, name: str, pattern: str, group: int) -> Column:
    """All matches as (kind, at, before, size, value): their number, the code points
    since the match before, the length, and that of the ``group``."""
    whole, regex = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lit(pattern)
    sizes = F.zip_with(F.split(text, pattern, -1), whole, lambda gap, found: F.struct(F.length(gap).alias("before"), F.length(found).alias("size")))
    values = F.regexp_extract_all(text, regex, F.lit(group)) if group else whole
    both = F.zip_with(sizes, values, lambda s, value: F.struct(s["before"].alias("before"), s["size"].alias("size"), F.length(value).alias("value")))
    rows = F.transform(both, lambda s, i: F.struct(F.lit(name).alias("kind"), i.alias("at"), s["before"].alias("before"), s["size"].alias("size"), s["value"].alias("value")))
    return F.filter(rows, lambda s: s["size"].isNotNull())


def _is(names: list[str]) -> Column:
    return F.col("kind").isin(names)


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (kind, start,
    end) in code points, end exclusive, sorted by start and then as in ``KINDS``.

    Matches of one kind never overlap, the leftmost counting first. A match that is
    too short for its kind is no candidate. A weak candidate is dropped where it
    overlaps one of ``BASE_KINDS``. Another one needs parts within ``reach`` code
    points in its scope: an account needs a secret, an opaque string an identifier,
    and an endpoint both. NULL and empty texts have no spans; repeated rows, also
    those without an id, get equal results; other columns are ignored.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    weak = [name for name in KINDS if name not in BASE_KINDS]
    hinted = lambda name: reduce(Column.__or__, [F.contains("lowered", F.lit(hint)) for hint in HINTS[name]]) if name in HINTS else F.lit(True)
    texts = docs.select(F.col(doc_id).alias("id"), content.alias("text")).withColumn("lowered", F.lower("text"))
    texts = texts.select("id", "text", *((hinted(name) & F.col("text").rlike(kind[0])).alias(name) for name, kind in KINDS.items()))
    document = F.array(F.struct(F.lit("document").alias("kind"), *(F.lit(0).alias(c) for c in ("at", "before", "size", "value"))))
    matches = lambda held, *kind: F.when(held, _matches(F.col("text"), *kind)).otherwise(F.array())
    scopes = matches(reduce(Column.__or__, map(F.col, weak)), "scope", SCOPE_END, 0)
    found = F.concat(document, scopes, *(matches(F.col(name), name, kind[0], kind[1]) for name, kind in KINDS.items()))
    rows = texts.select("id", F.xxhash64("text").alias("content"), F.inline(found))
    # Rows that repeat an id with its text are counted and given back at the end.
    rows = rows.groupBy("id", "content", "kind", "at", "before", "size", "value").agg(F.count("*").alias("copies")).repartition("id", "content")

    own = ["id", "content"]
    so_far = Window.partitionBy(*own, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum(F.col("before") + F.col("size")).over(so_far)).withColumn("start", F.col("end") - F.col("size"))
    long_enough = _is(["document", "scope"])
    for name, kind in KINDS.items():
        long_enough = long_enough | ((F.col("kind") == name) & (F.col("value") >= kind[2]))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    placed = placed.where(long_enough).withColumn("order", order)

    by_place = Window.partitionBy(*own).orderBy("start", "order")
    before, after = by_place.rowsBetween(Window.unboundedPreceding, -1), by_place.rowsBetween(1, Window.unboundedFollowing)
    overlaps = (F.max(F.when(_is(BASE_KINDS), F.col("end"))).over(before) > F.col("start")) | (F.min(F.when(_is(BASE_KINDS), F.col("start"))).over(after) < F.col("end"))
    placed = placed.withColumns({"scope": F.count_if(F.col("kind") == "scope").over(before), "overlaps": F.coalesce(overlaps, F.lit(False))})
    placed = placed.where(~_is(["scope"]) & ~(_is(weak) & F.col("overlaps")))

    in_scope = Window.partitionBy(*own, "scope").orderBy("start", "order")
    before, after = in_scope.rowsBetween(Window.unboundedPreceding, -1), in_scope.rowsBetween(1, Window.unboundedFollowing)

    def near(role: str) -> Column:
        has = _is([name for name, kind in KINDS.items() if kind[3] == role])
        left, right = F.max(F.when(has, F.col("end"))).over(before), F.min(F.when(has, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - left <= reach, F.lit(False)) | F.coalesce(right - F.col("end") <= reach, F.lit(False))

    placed = placed.withColumns({role: near(role) for role in ("identifier", "secret")})
    linked = {"account": F.col("secret"), "opaque": F.col("identifier"), "endpoint": F.col("identifier") & F.col("secret")}
    reported = _is(BASE_KINDS)
    for name in weak:
        reported = reported | ((F.col("kind") == name) & linked[name])
    span = F.struct("start", "order", "end", "kind")
    spans = placed.groupBy(*own).agg(F.array_sort(F.collect_list(F.when(reported, span))).alias("spans"), F.max(F.when(_is(["document"]), F.col("copies"))).alias("copies"))
    shown = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.select(F.col("id").alias(doc_id), shown.alias("spans"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("col")
