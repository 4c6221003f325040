"""Find personal data: exact formats, and further spans that boosted trees accept.

Emails, IP addresses, card numbers and phone numbers in their standard formats
are always reported.  High-recall generators then propose looser spans, such as
spelled-out emails and phone numbers without a country code; gradient-boosted
trees judge each by its format and context.  Everything is a built-in
expression, the trees included, so texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A search that would start inside a run of such characters starts at the run's first one, or where the last match ended.
_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_GENERATORS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:\(at\)|\[at\]| at |@) ?[a-z0-9-]++(?:(?: ?(?:\(dot\)|\[dot\]| dot ) ?|\.)[a-z0-9-]++)++",
    "phone": r"\(?(?<![0-9])(?:[0-9]{7,15}|[0-9]{2,5}(?:\)[ .-]?|[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,4})(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
}
FEATURES = ("digits", "length", "groups", "first_group", "last_group", "dots", "dashes", "brackets", "at_sign", "cue", "joined", "luhn")
# What a text must hold for a format or generator to match at all; most texts are done after these quick tests.
_NEEDS = {
    ("exact", "email"): lambda text: text.contains("@"),
    ("exact", "phone"): lambda text: text.contains("+"),
    ("loose", "email"): lambda text: text.rlike(r"(?i)(?:[(\[ ]at[)\] ]|@) ?[a-z0-9-]++(?:\.[a-z0-9]| ?[(\[ ]dot[)\] ])"),
}
_CUES = r"(?i)(?:tel|phone|mobile|call|fax|card|visa|mail|contact)[^A-Za-z]*$"
_PART = 256
_SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"


def _running_sum(steps: Column) -> Column:
    """The sums of the first one, two, ... numbers of an array, built part by part so that long arrays stay cheap."""

    def sums(part: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("all"), F.lit(0).cast("bigint").alias("last"))
        return F.aggregate(part, start, lambda a, x: F.struct(F.array_append(a["all"], a["last"] + x).alias("all"), (a["last"] + x).alias("last")))["all"]

    parts = F.transform(F.sequence(F.lit(0), F.ceil(F.size(steps) / _PART).cast("int") - 1), lambda i: sums(F.slice(steps, i * _PART + 1, _PART)))
    before = F.flatten(F.array(F.array(F.lit(0).cast("bigint")), sums(F.transform(parts, lambda part: F.element_at(part, -1)))))
    return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, base: F.transform(part, lambda x: x + base)))


def _spans(text: Column, pattern: str, values: Column, kind: int) -> Column:
    """Where each of ``values``, the pattern's matches, lies in ``text``, with some of the text on either side."""
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: (F.length(gap) + F.length(value)).cast("bigint"))
    around = F.zip_with(gaps, F.slice(gaps, F.lit(2), F.size(values)), lambda a, b: F.struct(F.right(a, F.lit(20)).alias("before"), F.left(b, F.lit(2)).alias("after")))
    found = F.arrays_zip(_running_sum(steps).alias("end"), values.alias("value"), F.slice(around, F.lit(1), F.size(values)).alias("around"))
    spans = F.transform(
        found,
        lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"), s["around"].alias("around")),
    )
    return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(f"array<{_SPAN[:-1]},around:struct<before:string,after:string>>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.transform(F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0))), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= F.lit(3))
    & F.forall(F.split(value, r"\."), lambda part: F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255),
    "card": lambda value: F.length(_digits(value)).between(12, 19) & _luhn(value),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _features(value: Column, before: Column, after: Column) -> Column:
    """The numbers on which the trees decide, as a struct."""
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    size = lambda i: F.coalesce(F.length(F.try_element_at(groups, F.lit(i))), F.lit(0))
    numbers = [
        F.length(_digits(value)),
        F.length(value),
        F.size(groups),
        size(1),
        size(-1),
        F.length(F.regexp_replace(value, r"[^.]", "")),
        F.length(F.regexp_replace(value, r"[^-]", "")),
        F.length(F.regexp_replace(value, r"[^()\[\]]", "")),
        value.rlike(r"(?i)@|\bat\b").cast("int"),
        before.rlike(_CUES).cast("int"),
        (before.rlike(r"[\p{L}0-9.,$€/:-]$") | after.rlike(r"^[\p{L}0-9%€/:-]")).cast("int"),
        _VALID["card"](value).cast("int"),
    ]
    return F.struct(*[number.cast("double").alias(name) for name, number in zip(FEATURES, numbers)])


def example_spans(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled spans in invented contexts: ``before``, ``value``, ``after`` and ``label`` (1: personal data).

    Digits and words follow from the row number, so the examples are the same each time.
    """
    ids = spark.range(rows).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h"))
    digits = F.translate("h", "abcdef", "123456")
    d = lambda start, n: F.substring(digits, start, n)
    name, host = F.translate(F.substring("h", 40, 6), "0123456789", "ghijklmnop"), F.translate(F.substring("h", 50, 5), "0123456789", "qrstuvwxyz")
    # Fifteen digits and the one that makes them a valid card number, or the one after that.
    check = F.element_at(F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: _luhn(F.concat(d(1, 15), c.cast("string")))), 1)
    card = lambda separator, last: F.concat_ws(separator, d(1, 4), d(5, 4), d(9, 4), F.concat(d(13, 3), (last % 10).cast("string")))
    personal = [
        F.concat(F.lit("("), d(1, 3), F.lit(") "), d(4, 3), F.lit("-"), d(7, 4)),
        F.concat(d(1, 3), F.lit("-"), d(4, 3), F.lit("-"), d(7, 4)),
        F.concat(d(1, 3), F.lit("."), d(4, 3), F.lit("."), d(7, 4)),
        F.concat(d(1, 3), F.lit("-"), d(4, 2), F.lit("-"), d(6, 4)),
        F.concat(name, F.lit(" (at) "), host, F.lit(" (dot) com")),
        F.concat(name, F.lit(" at "), host, F.lit(" dot org")),
        F.concat(name, F.lit("[at]"), host, F.lit("[dot]net")),
        F.concat(name, F.lit(" (at) "), host, F.lit(".com")),
        F.concat(name, F.lit("[at]"), host, F.lit(".org")),
        F.upper(F.concat(name, F.lit(" at "), host, F.lit(" dot com"))),
        F.concat(F.lit("("), d(1, 3), F.lit(")"), d(4, 3), F.lit("-"), d(7, 4)),
        card(".", check),
    ]
    # Numbers that only the words before them tell from others.
    unclear = [d(1, 10), F.concat(d(1, 3), F.lit("-"), d(4, 4)), F.concat(F.lit("0"), d(1, 2), F.lit(" "), d(3, 7)), F.concat(name, F.lit(" at "), host, F.lit(".com"))]
    other = [
        F.concat(F.lit("20"), d(1, 2), F.lit("-"), d(3, 2), F.lit("-"), d(5, 2)),
        F.concat(d(1, 2), F.lit("."), d(3, 2), F.lit(".20"), d(5, 2)),
        F.concat(d(1, 2), F.lit(" "), d(3, 3), F.lit(" "), d(6, 3)),
        F.concat(d(1, 3), F.lit(" "), d(4, 3), F.lit(" "), d(7, 3)),
        card(" ", check + 1),
        card("", check + 1),
        card(".", check + 1),
        F.concat(F.lit("19"), d(1, 2), F.lit("-20"), d(3, 2)),
        F.concat(d(1, 4), F.lit("-"), d(5, 4), F.lit("-"), d(9, 4)),
    ]
    label = (F.col("id") % 2).cast("double")
    pick = lambda forms, by: F.element_at(F.array(*forms), (F.col("id") / by % len(forms)).cast("int") + 1)
    is_unclear = F.pmod(F.hash("h", F.lit(2)), F.lit(4)) == 0
    cue = F.when(F.pmod(F.hash("h"), F.lit(10)) < F.when(label == 1, 5).otherwise(1), pick([F.lit("phone: "), F.lit("call "), F.lit("contact ")], 7))
    cue = F.when(is_unclear, F.when(label == 1, pick([F.lit("phone: "), F.lit("call "), F.lit("contact ")], 7))).otherwise(cue)
    # The same formats inside longer codes, prices and ratios are not personal.
    inside = (label == 0) & ~is_unclear & (F.pmod(F.hash("h", F.lit(1)), F.lit(3)) == 0)
    value = F.when(is_unclear, pick(unclear, 2)).when((label == 1) | inside, pick(personal, 2)).otherwise(pick(other, 2))
    return ids.select(
        F.concat(F.lit("word "), F.when(inside, "ref/").otherwise(F.coalesce(cue, F.lit("")))).alias("before"), value.alias("value"), F.lit(" word").alias("after"), label.alias("label")
    )


class SpanJudge:
    """Boosted trees as one expression, with the least score at which a span is accepted."""

    def __init__(self, model: GBTClassificationModel, threshold: float):
        self.trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees)]
        self.threshold = threshold

    def accepts(self, features: Column) -> Column:
        total = reduce(Column.__add__, [self._value(node, features) * weight for weight, node in self.trees])
        return total >= self.threshold

    def _value(self, node, features: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        left = features[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(left, self._value(node.leftChild(), features)).otherwise(self._value(node.rightChild(), features))


def train_span_judge(examples: DataFrame, precision: float = 0.99, trees: int = 10) -> SpanJudge:
    """Fit boosted trees on three quarters of ``examples`` and set the threshold on the rest.

    The threshold is the least score from which on at least ``precision`` of
    the held-out spans are personal data; if there is none, nothing is accepted.
    """
    rows = examples.select(_features(F.col("value"), F.col("before"), F.col("after")).alias("f"), "label", F.pmod(F.xxhash64("value"), F.lit(4)).alias("part"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("f.*", "label", "part")).coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(rows.where("part > 0"))
    judged = model.transform(rows.where("part = 0")).select(F.round(vector_to_array("rawPrediction")[1] / 2, 9).alias("score"), "label")
    held_out = sorted(((row["score"], row["label"]) for row in judged.collect()), reverse=True)
    rows.unpersist()
    threshold, good = float("inf"), 0.0
    for n, (score, label) in enumerate(held_out, 1):
        good += label
        if good / n >= precision and (n == len(held_out) or held_out[n][0] < score):
            threshold = score - 1e-6
    return SpanJudge(model, threshold)


def find_personal_data(docs: DataFrame, judge: SpanJudge, text_column: str = "text") -> DataFrame:
    """Add ``exact`` and ``judged``, arrays of the spans found in each whole text.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (a
    place in ``KINDS``) and ``value``, in order of start, then kind.  ``exact``
    holds the standard formats, which may overlap between kinds.  ``judged``
    holds accepted candidates that overlap neither those nor an earlier
    accepted one.  A null text counts as empty.  Columns of these names
    are replaced.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("exact", "judged")]
    patterns = [("exact", kind, pattern) for kind, pattern in _FORMATS.items()] + [("loose", kind, pattern) for kind, pattern in _GENERATORS.items()]
    # Matches are columns of their own, so that each pattern runs over a text once.
    tested = docs.select(*kept, text.alias("_text"), text.rlike("[0-9]").alias("_digit"))

    def matches(group: str, kind: str, pattern: str) -> Column:
        possible = _NEEDS.get((group, kind), lambda _: F.col("_digit"))(F.col("_text"))
        return F.when(possible, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>")).alias(f"_{group}_{kind}")

    matched = tested.select(*kept, "_text", *[matches(*pattern) for pattern in patterns])

    def found(group: str) -> Column:
        return F.concat(*[_spans(F.col("_text"), pattern, F.col(f"_{g}_{kind}"), KINDS.index(kind)) for g, kind, pattern in patterns if g == group])

    def plain(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(*[s[name].alias(name) for name in ("start", "kind", "end", "value")])))

    def valid(span: Column) -> Column:
        return reduce(Column.__or__, [(span["kind"] == i) & _VALID[kind](span["value"]) for i, kind in enumerate(KINDS)])

    spans = matched.select(*kept, F.filter(found("exact"), valid).alias("_exact"), found("loose").alias("_loose"))
    described = F.transform("_loose", lambda s: F.struct(s.alias("span"), _features(s["value"], s["around"]["before"], s["around"]["after"]).alias("f")))
    accepted = F.transform(F.filter(described, lambda c: judge.accepts(c["f"])), lambda c: c["span"])
    spans = spans.select(*kept, plain(F.col("_exact")).alias("exact"), plain(accepted).alias("_accepted"))
    return spans.select(*kept, "exact", F.when(F.size("_accepted") > 0, _apart(F.col("exact"), F.col("_accepted"))).otherwise(F.col("_accepted")).alias("judged"))


def _apart(exact: Column, accepted: Column) -> Column:
    """The accepted spans, from left to right, that overlap neither an exact one nor the accepted one before."""
    marked = F.concat(F.transform(exact, lambda s: F.struct(s.alias("span"), F.lit(True).alias("exact"))), F.transform(accepted, lambda s: F.struct(s.alias("span"), F.lit(False).alias("exact"))))
    zero = F.lit(0).cast("bigint")
    start = F.struct(F.array().cast(f"array<{_SPAN}>").alias("kept"), zero.alias("kept_end"), zero.alias("exact_end"))

    def step(state: Column, item: Column) -> Column:
        span, kept = item["span"], state["kept"]
        hit = item["exact"] & (state["kept_end"] > span["start"])
        fits = ~item["exact"] & (span["start"] >= F.greatest(state["kept_end"], state["exact_end"]))
        return F.struct(
            F.when(hit, F.slice(kept, F.lit(1), F.size(kept) - 1)).when(fits, F.array_append(kept, span)).otherwise(kept).alias("kept"),
            F.when(hit, zero).when(fits, span["end"]).otherwise(state["kept_end"]).alias("kept_end"),
            F.when(item["exact"], F.greatest(state["exact_end"], span["end"])).otherwise(state["exact_end"]).alias("exact_end"),
        )

    return F.aggregate(F.array_sort(marked), start, step)["kept"]


def document_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every document.

    Returns ``doc_id``, the number of standard-format spans of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (of those
    spans, written as kind:start:end and joined by commas) and ``spans``, all
    spans written likewise.
    """
    judge = train_span_judge(example_spans(docs.sparkSession))
    found = find_personal_data(docs.select("doc_id", "text"), judge)
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(written(F.col("exact")), 256).alias("base_sha256"), written(F.array_sort(F.concat("exact", "judged"))).alias("spans"))
