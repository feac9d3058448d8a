"""Personal data in texts: fixed forms, and what stands where such data stands.

Addresses and numbers of fixed form are found by pattern.  They are the seeds of a
second search.  The two words before a find make a lexical context, or the only one
if it starts the line, as a label does.  Looser forms of the same kind, such as a
phone number without its country code, are gathered with their contexts too.  A
context is trusted if nearly all values that it introduces are known for personal
data.  The loose forms in it are then known too, and can make further contexts
trusted, until no more are found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import ship_code, staged

KINDS = ("email", "ip", "card", "phone")
MIN_TRUST = 0.9
# A context needs so many different known values before it can vouch for others.
MIN_SEEDS = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Looser forms, taken only on the word of a trusted context.
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?(?:\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+"),
    "ip": re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    "card": re.compile(r"(?<![\w-])[0-9]{4}(?:[ -]?[0-9]{4}){2,3}(?![\w-])"),
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
}
_CONTEXT = re.compile(r"(?:(\w+)\W+|\A\W*)(\w+)\W*\Z")
LINE_START = "^"
CONTEXT_CHARS = 80


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each @ is looked at once, so long runs of letters cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while m := _IP.search(text, at):
        at = m.end()
        # Parts may have any number of leading zeros, more than int() takes.
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(m.group())) <= 15:
            yield m.span()


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all finds of fixed form, in order of start and kind."""
    finders = [_emails] if "@" in text else [None]
    finders += [_ips, _cards, _phones] if _DIGIT.search(text) else []
    return sorted((a, kind, b) for kind, find in enumerate(finders) if find for a, b in find(text))


def _context(text: str, start: int) -> str | None:
    """The two words before ``start`` on its line, or the line's start and its only word."""
    _, line_end, before = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")
    words = _CONTEXT.search(before)
    if not words:
        return None
    whole_line = line_end or start <= CONTEXT_CHARS
    return f"{words[1] or (LINE_START if whole_line else '')} {words[2]}".lower()


def scan(text: str | None) -> tuple[list[dict], list[dict]]:
    """Finds of fixed form and of loose form in a text, with their contexts."""
    text = text or ""
    fixed = fixed_forms(text)
    taken = [(a, b) for a, _, b in fixed]
    loose = []
    if _DIGIT.search(text) or "at)" in text or "at]" in text:
        for kind, name in enumerate(KINDS):
            for m in _LOOSE[name].finditer(text):
                if all(m.end() <= a or b <= m.start() for a, b in taken):
                    taken.append(m.span())
                    loose.append((m.start(), kind, m.end()))
    return tuple(
        [
            {"kind": KINDS[k], "start": a, "end": b, "context": _context(text, a), "value": text[a:b].lower()}
            for a, k, b in found
        ]
        for found in (fixed, loose)
    )


def _named(spans: list[dict]) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


FOUND = "array<struct<kind:string,start:int,end:int,context:string,value:string>>"


def scan_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, ``fixed`` and ``loose`` finds, and ``base_sha256`` of the fixed ones."""
    ship_code(docs.sparkSession)
    find = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("value", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text) for text in batch.column(2).to_pylist()]
            digests = [hashlib.sha256(_named(fixed).encode()).hexdigest() for fixed, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([x[i] for x in found], find) for i in (0, 1)), pa.array(digests, pa.string())],
                ["doc_id", "text_key", "fixed", "loose", "base_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    return texts.mapInArrow(search, f"doc_id long, text_key long, fixed {FOUND}, loose {FOUND}, base_sha256 string")


def trusted_contexts(scanned: DataFrame, min_trust: float = MIN_TRUST, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Contexts (kind ``k``, context ``c``) that introduce personal data of a kind.

    A context is trusted if at least ``min_seeds`` of its different values, and the share
    ``min_trust`` of them, are known: by their fixed form, or from contexts that were
    trusted before.  So no context is ever trusted for values known from itself alone.
    """
    found = scanned.select(F.explode("fixed").alias("f"), F.lit(1).alias("known")).union(
        scanned.select(F.explode("loose").alias("f"), F.lit(0).alias("known"))
    )
    waiting = staged(
        found.where(F.col("f.context").isNotNull())
        .groupBy("f.kind", "f.context", F.xxhash64("f.value").alias("value"))
        .agg(F.max("known").alias("known")),
        "context-values",
    )
    of_context = (F.col("kind") == F.col("k")) & (F.col("context") == F.col("c"))
    trusted = None
    while True:
        scores = waiting.groupBy(F.col("kind").alias("k"), F.col("context").alias("c")).agg(
            F.sum("known").alias("seeds"), F.avg("known").alias("trust")
        )
        new = staged(scores.where((F.col("seeds") >= min_seeds) & (F.col("trust") >= min_trust)).select("k", "c"), "new-contexts")
        trusted = trusted.union(new) if trusted else new
        revealed = waiting.where("known = 0").join(new, of_context, "left_semi")
        revealed = staged(revealed.select(F.col("kind").alias("of_kind"), F.col("value").alias("of_value")).distinct(), "revealed-values")
        if revealed.isEmpty():
            return trusted
        same = (F.col("kind") == F.col("of_kind")) & (F.col("value") == F.col("of_value"))
        known = F.when(F.col("of_value").isNotNull(), 1).otherwise(F.col("known")).alias("known")
        rest = waiting.join(new, of_context, "left_anti").join(revealed, same, "left")
        waiting = staged(rest.select("kind", "context", "value", known), "context-values")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document.

    Returns doc_id, text_key, n_email, n_ip, n_card, n_phone (finds of fixed form),
    base_sha256 (of those, as kind:start:end, comma-joined), ``found`` (kind, start and end
    in code points, of all finds by start and kind) and ``spans`` (the same as text).
    A null or empty text has none; repeated rows give equal rows; an empty table
    gives none.
    """
    scanned = staged(scan_texts(docs).withColumn("row_no", F.monotonically_increasing_id()), "personal-data")
    trusted = staged(trusted_contexts(scanned), "trusted-contexts")
    loose = scanned.select(F.col("row_no").alias("of_row"), F.explode("loose").alias("f"))
    added = loose.join(trusted, (F.col("f.kind") == F.col("k")) & (F.col("f.context") == F.col("c")), "left_semi")
    added = added.groupBy("of_row").agg(F.collect_list("f").alias("added"))
    order = F.array(*map(F.lit, KINDS))
    span = lambda f: F.struct(f["start"].alias("start"), F.array_position(order, f["kind"]).alias("no"), f["end"].alias("end"), f["kind"].alias("kind"))
    everything = F.concat("fixed", F.coalesce("added", F.array().cast(FOUND)))
    count = lambda kind: F.size(F.filter("fixed", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = scanned.join(added, F.col("row_no") == F.col("of_row"), "left")
    return joined.select(
        "doc_id", "text_key", *map(count, KINDS), "base_sha256", F.sort_array(F.transform(everything, span)).alias("found")
    ).withColumn("spans", F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find replaced by its kind in brackets; all else stays as it is."""
    found = personal_data(docs).where(F.size("found") > 0)
    spans = staged(found.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(F.first("found").alias("found")), "spans")

    @F.arrow_udf("string")
    def redact(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            if spans:
                parts, at = [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
                    at = max(at, span["end"])
                text = "".join(parts) + text[at:]
            out.append(text)
        return pa.array(out, pa.string())

    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    # Both sides grow with the corpus, so neither is ever sent to all tasks.
    joined = rows.join(spans.hint("merge"), same, "left").select("row", "found")
    text = redact(F.col("row.text"), F.col("found"))
    return joined.withColumn("clean", text).select(*(F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
