"""Personal data in texts: e-mail and IP addresses, card and phone numbers by pattern; credentials by weak supervision.

The four base kinds are exact patterns with checks. Credentials (passwords,
access keys, tokens) have no fixed form. Candidates are runs that mix letters
and digits. Labelers vote on each: a regular expression for known key shapes, a
gazetteer of words that announce a secret, and two looks at the context and the
mix of characters. Expectation-maximisation estimates from all candidates how
reliable each labeler is, and the resulting soft labels train a naive Bayes
classifier on the form of the span, which decides together with the votes.

Everything runs in DataFrame functions, in time linear in a text's length and
matches. Null text counts as empty, repeated rows get equal results, a corpus
without candidates adds no spans, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import saved

KINDS = ["email", "ip", "card", "phone", "secret"]

# Runs are entered at their first character only (or where the last match ended) and never given
# back, which finds the same matches as the plain patterns in time linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{8,}+"

ISSUED_KEYS = r"^AKIA[A-Z0-9]{16}$"
"""Keys that their issuer marks with a fixed prefix count without a vote."""
KEY_SHAPES = r"^([0-9a-f]{16,}|[0-9A-F]{16,}|[A-Za-z0-9]{32,})$"
SECRET_WORDS = r"(?i)(password|passwd|pwd|passphrase|secret|token|api_?key|access_?key|credentials?)\W{0,4}$"
ASSIGNED = r"[=:]\s?[\"']?$"

LABELERS = ["shape", "word", "assigned", "scattered"]
FEATURES = ["letters", "size", "digits"]
EM_TURNS = 25
SURE = 0.9
"""Probability from which a candidate counts as a credential."""

_SPAN = "struct<start:int,stop:int,value:string,before:string>"
_SPANS = f"array<{_SPAN}>"
CONTEXT = 24
"""Characters before a match that the labelers see."""
_BLOCK = 32
_CHUNK = 512


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scanned(items: Column, carry: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a carried value; ``step`` gives the next carried value and an array of results.

    Results grow in blocks and blocks of blocks, since every addition to a list
    copies all of it, which takes quadratic time on texts with very many matches.
    """
    state = lambda value, out: F.struct(value.alias("carry"), out.alias("out"))

    def add(done: Column, x: Column) -> Column:
        value, out = step(done["carry"], x)
        return state(value, F.concat(done["out"], out))

    def through(a: Column) -> Column:
        def part(value: Column, start: Column, size: int, count: Column) -> Column:
            """Carried value and results after ``count`` parts of this size, from this place on."""
            nothing = state(value, F.array().cast(f"array<{kind}>"))
            if size == 1:
                return F.aggregate(F.slice(a, start + 1, count), nothing, add)

            def block(done: Column, k: Column) -> Column:
                at = start + k * size
                smaller = size // _BLOCK
                left = ((F.size(a) - at) / smaller).cast("int") + int(smaller > 1)
                return _bound(part(done["carry"], at, smaller, F.least(F.lit(_BLOCK), left)), lambda x: state(x["carry"], F.concat(done["out"], x["out"])))

            return F.aggregate(F.sequence(F.lit(0), count - 1), nothing, block)

        return part(carry, F.lit(0), _BLOCK**2, (F.size(a) / _BLOCK**2).cast("int") + 1)["out"]

    return _bound(items, through)


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern that never matches nothing: start and stop in code points, value, and the characters before it."""
    part = lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("tail"), value.alias("value"))
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), part)

    def step(last: Column, x: Column) -> tuple[Column, Column]:
        start = last["stop"] + x["gap"]
        stop = start + F.length(x["value"])
        before = F.right(F.concat(last["value"], x["tail"]), F.lit(CONTEXT))
        span = F.struct(start.alias("start"), stop.alias("stop"), x["value"].alias("value"), before.alias("before"))
        # After the last match there is a gap without a value.
        return F.struct(stop.alias("stop"), x["value"].alias("value")), F.when(x["value"].isNull(), F.array().cast(_SPANS)).otherwise(F.array(span))

    return _scanned(parts, F.struct(F.lit(0).alias("stop"), F.lit("").alias("value")), step, _SPAN)


def _apart(found: Column, base: Column) -> Column:
    """The spans in ``found``, which do not overlap each other, that overlap none in ``base``."""
    event = lambda own: lambda x: F.struct(x["start"].alias("start"), F.lit(own).alias("own"), x.alias("span"))
    end = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(False).alias("own"), F.lit(None).cast(_SPAN).alias("span"))
    events = F.sort_array(F.concat(F.transform(found, event(True)), F.transform(base, event(False)), F.array(end)))

    def step(last: Column, x: Column) -> tuple[Column, Column]:
        # A span waits for the next event, which shows whether a base span starts inside it.
        free = last["waits"].isNotNull() & (x["own"] | (last["waits"]["stop"] <= x["start"]))
        waits = F.when(x["own"] & (x["start"] >= last["reach"]), x["span"])
        reach = F.when(x["own"], last["reach"]).otherwise(F.greatest(last["reach"], x["span"]["stop"]))
        return F.struct(reach.alias("reach"), waits.alias("waits")), F.when(free, F.array(last["waits"])).otherwise(F.array().cast(_SPANS))

    first = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(_SPAN).alias("waits"))
    return F.when((F.size(found) > 0) & (F.size(base) > 0), _scanned(events, first, step, _SPAN)).otherwise(found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))


def _spans(text: Column, hint: Column, pattern: str, holds: Callable[[Column], Column]) -> Column:
    """Matches that pass a check. Texts without the hint are not searched."""
    return F.when(hint, F.filter(located(text, pattern), lambda x: holds(x["value"]))).otherwise(F.array().cast(_SPANS))


def with_base_spans(rows: DataFrame) -> DataFrame:
    """Add a column of spans for each base kind to rows with a non-null ``text``."""
    text, digit = F.col("text"), F.col("text").rlike("[0-9]")
    return rows.withColumns({
        "email": _spans(text, text.contains("@"), EMAIL, lambda v: F.lit(True)),
        "ip": _spans(text, digit, IP, lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255)),
        "card": _spans(text, digit, CARD, _card),
        "phone": _spans(text, text.contains("+"), PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
    })


def _with_candidates(rows: DataFrame) -> DataFrame:
    """Add ``candidates``: runs outside base spans that may be credentials, with votes and features of form."""
    rows = rows.withColumn("__base", F.concat("email", "ip", "card", "phone")).withColumn("__found", _spans(F.col("text"), F.col("text").rlike("[0-9]"), CANDIDATE, lambda v: F.lit(True)))

    def described(x: Column) -> Column:
        value, before, n = x["value"], x["before"], F.length(x["value"])
        digits = F.length(_digits(value))
        turns = F.length(F.regexp_replace(value, "[0-9]+", "0")) - F.length(F.regexp_replace(value, "[0-9]+", ""))
        votes = [value.rlike(KEY_SHAPES), before.rlike(SECRET_WORDS), before.rlike(ASSIGNED), turns >= 3]
        form = [
            F.when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[0-9A-Z]+$"), "upper").when(value.rlike("^[0-9a-z]+$"), "lower").otherwise("mixed"),
            F.when(n < 12, "short").when(n < 24, "middle").otherwise("long"),
            F.when(digits * 5 < n, "few").when(digits * 2 < n, "some").otherwise("many"),
        ]
        return F.struct(x["start"].alias("start"), x["stop"].alias("stop"), value.rlike(ISSUED_KEYS).alias("issued"), *(v.alias(k) for k, v in zip(LABELERS + FEATURES, votes + form)))

    return rows.withColumn("candidates", F.transform(_apart(F.col("__found"), F.col("__base")), described)).drop("__base", "__found")


@dataclass
class SecretModel:
    """How likely a credential is, and how often each labeler votes for credentials and for other candidates."""

    prior: float = 0.3
    hits: dict[str, float] = field(default_factory=lambda: dict.fromkeys(LABELERS, 0.8))
    false_alarms: dict[str, float] = field(default_factory=lambda: dict.fromkeys(LABELERS, 0.1))
    form: dict[str, dict[str, float]] = field(default_factory=lambda: {f: {} for f in FEATURES})
    """Per feature and value, the logarithm of its odds among credentials against the others."""

    def by_votes(self, votes: Callable[[str], Column]) -> Column:
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for k in LABELERS:
            p, q = self.hits[k], self.false_alarms[k]
            odds = odds + F.when(votes(k), math.log(p / q)).otherwise(math.log((1 - p) / (1 - q)))
        return 1 / (1 + F.exp(-odds))

    def decides(self, x: Column) -> Column:
        """The classifier: odds of the votes times those of the form."""
        odds = F.log(self.by_votes(lambda k: x[k]) / (1 - self.by_votes(lambda k: x[k])))
        for f, values in self.form.items():
            for value, weight in values.items():
                odds = odds + F.when(x[f] == value, weight).otherwise(0.0)
        return x["issued"] | (1 / (1 + F.exp(-odds)) >= SURE)


def fit_secrets(docs: DataFrame) -> SecretModel:
    """Estimate the labelers' reliability and train the classifier on all candidates of the texts."""
    rows = _with_candidates(with_base_spans(docs.select(F.coalesce("text", F.lit("")).alias("text"))))
    kinds = LABELERS + FEATURES
    # Votes and features take few values, so this table has at most 576 rows for any corpus.
    cells = saved(rows.select(F.explode("candidates").alias("c")).where("not c.issued").groupBy(*(F.col(f"c.{k}").alias(k) for k in kinds)).count())
    model = SecretModel()
    for _ in range(EM_TURNS):
        p = model.by_votes(F.col)
        yes, no = F.col("count") * p, F.col("count") * (1 - p)
        sums = cells.agg(F.sum(yes).alias("yes"), F.sum(no).alias("no"), *(F.sum(F.when(F.col(k), s).otherwise(0.0)).alias(f"{k}_{n}") for k in LABELERS for n, s in (("yes", yes), ("no", no)))).first()
        if sums["yes"] is None:
            return model
        before = model.prior
        # One imagined candidate of either sort keeps every rate off 0 and 1.
        model.prior = (sums["yes"] + 1) / (sums["yes"] + sums["no"] + 2)
        model.hits = {k: (sums[f"{k}_yes"] + 0.8) / (sums["yes"] + 1) for k in LABELERS}
        model.false_alarms = {k: (sums[f"{k}_no"] + 0.1) / (sums["no"] + 1) for k in LABELERS}
        if abs(model.prior - before) < 1e-6:
            break
    p = model.by_votes(F.col)
    for f in FEATURES:
        found = cells.groupBy(f).agg(F.sum(F.col("count") * p).alias("yes"), F.sum(F.col("count") * (1 - p)).alias("no")).collect()
        yes, no = sum(r["yes"] for r in found), sum(r["no"] for r in found)
        model.form[f] = {r[f]: math.log((r["yes"] + 1) / (yes + 4)) - math.log((r["no"] + 1) / (no + 4)) for r in sorted(found, key=lambda r: r[f])}
    return model


def with_spans(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Add ``spans`` to every row: kind (its place in KINDS), start and stop, by start, then kind. Counts of base kinds are ``n_<kind>``."""
    model = model or fit_secrets(docs)
    rows = _with_candidates(with_base_spans(docs))
    rows = rows.withColumn("secret", F.filter("candidates", model.decides))
    span = lambda no: lambda x: F.struct(x["start"].alias("start"), F.lit(no).alias("kind"), x["stop"].alias("stop"))
    spans = [F.transform(k, span(no)) for no, k in enumerate(KINDS)]
    counts = {f"n_{k}": F.size(k).cast("long") for k in KINDS[:4]}
    return rows.withColumns(counts | {"base_spans": F.sort_array(F.concat(*spans[:4])), "spans": F.sort_array(F.concat(*spans))}).drop(*KINDS, "candidates")


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["stop"])), ",")


def found(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, counts of the base kinds, a hash of the base spans, and all ``spans`` as kind:start:end."""
    rows = with_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return rows.select("doc_id", *(f"n_{k}" for k in KINDS[:4]), F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, in its columns, with each span in ``text`` replaced by its kind, such as ``[EMAIL]``. Null stays null."""
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("d"), F.coalesce("text", F.lit("")).alias("text"))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS), F.lit(""))

    def clean(chunks: Column) -> Column:
        def between(start: Column, stop: Column) -> Column:
            # Counting characters from the start of a long text for every span would take quadratic time.
            first = (start / _CHUNK).cast("int")
            near = F.array_join(F.slice(chunks, first + 1, (stop / _CHUNK).cast("int") - first + 1), "")
            return F.substring(near, start % _CHUNK + 1, stop - start)

        def step(at: Column, x: Column) -> tuple[Column, Column]:
            parts = F.array(between(at, x["start"]), names[x["kind"]])
            return F.greatest(at, x["stop"]), F.when(x["start"] < at, F.array().cast("array<string>")).otherwise(parts)

        # The end of the text is a span without a name.
        size = F.length("text")
        end = F.struct(size.alias("start"), F.lit(len(KINDS)).alias("kind"), size.alias("stop"))
        return F.array_join(_scanned(F.concat("spans", F.array(end)), F.lit(0), step, "string"), "")

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK}}}+"), F.lit(0))
    rows = with_spans(rows).withColumn("__clean", F.when(F.size("spans") > 0, _bound(chunks, clean)).otherwise(F.col("d.text")))
    return rows.select(*(F.col("__clean").alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
