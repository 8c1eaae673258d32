"""Find personal data: patterns propose spans, checksums confirm them, words nearby adjust the score.

E-mail and IP addresses, payment cards (Luhn) and international phone numbers are reported
wherever they are well-formed.  Bank accounts (mod 97), secrets and national phone numbers look
like other strings too; each starts from a score that words before it raise or lower.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret", "local_phone")
CONTEXT_CHARS = 30
MIN_SCORE = 0.5
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
_email_here, _email_next = re.compile(_EMAIL), re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL)
#: A match always begins where its run of digits does, so later digits of a run need no try.
_ip = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_card = re.compile(r"[0-9]([ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_iban = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_secret = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_-])")
_local_phone = re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[ /-]?[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])")
_digit = re.compile("[0-9]")
_hints = {
    "iban": re.compile(r"iban|account|konto|compte|cuenta", re.I),
    "secret": re.compile(r"password|passwd|secret|token|api.?key|credential", re.I),
    "local_phone": re.compile(r"phone|call|tel|fax|mobile|téléphone|teléfono", re.I),
}
_counter_hints = re.compile(r"isbn|order|invoice|version|commit|sha\d*|checksum|example", re.I)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> list[tuple[int, int]]:
    found, at = [], 0
    while match := (at and _email_here.match(text, at)) or _email_next.search(text, at):
        found.append(match.span())
        at = match.end()
    return found


def _with_context(kind: str, text: str, start: int, score: float) -> float:
    before = text[max(0, start - CONTEXT_CHARS):start]
    return score + 0.4 * bool(_hints[kind].search(before)) - 0.3 * bool(_counter_hints.search(before))


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span, by kind and start; offsets count characters."""
    spans = []
    if not text:
        return spans
    if "@" in text:
        spans += [("email", a, b, 1.0) for a, b in _emails(text)]
    if not _digit.search(text):
        return spans
    for match in _ip.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *match.span(), 1.0))
    for match in _card.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *match.span(), 1.0))
    if "+" in text:
        spans += [("phone", *match.span(), 1.0) for match in _phone.finditer(text)
                  if 9 <= len(_digit.findall(match.group())) <= 15]
    starts, ends = _joined([span[1:3] for span in spans])
    free = lambda match: (k := bisect_right(ends, match.start())) == len(ends) or match.end() <= starts[k]
    more = [("iban", match, 0.9) for match in _iban.finditer(text)
            if 15 <= len(account := match.group().replace(" ", "")) <= 34 and mod_97(account)]
    more += [("secret", match, 0.3) for match in _secret.finditer(text) if _digit.search(match.group())]
    more += [("local_phone", match, 0.3) for match in _local_phone.finditer(text)]
    for kind, match, score in more:
        score = _with_context(kind, text, match.start(), score)
        if score >= MIN_SCORE and free(match):
            spans.append((kind, *match.span(), min(score, 1.0)))
    return spans


def redact(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((a, -b, kind) for kind, a, b, _ in find_spans(text)):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -end)
    return text if not parts else "".join(parts) + text[at:]


@F.arrow_udf(SPANS)
def personal_spans(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    return pa.array([[dict(zip(names, span, strict=True)) for span in find_spans(t.as_py())] for t in texts], kind)


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(t.as_py()) for t in texts], pa.string())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table; a null text has none."""
    found = (spark.read.parquet(f"{table_dir}/documents.parquet")
             .select("doc_id", personal_spans("text").alias("spans")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
