"""Secret scans: known forms of credentials, and random-looking strings.

Known forms are found by patterns.  Strings that no pattern names are judged
by two character Markov models, one of random strings and one of ordinary
identifiers: the log-likelihood ratio of a string's character pairs says which
of the two it resembles.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmediator.llm.corpus import let, table

#: Kind, pattern, the group that must be long enough, and its least length.
KNOWN_FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),  # runs are maximal, so shorter ones can be left out at once
]
#: Characters of the strings that the models judge, and their least length.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"

#: Matches whose positions are counted together.
BLOCK = 128

Span = "array<struct<start:int,end:int,kind:string,value:string>>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches from left to right with their positions in code points, which
    follow from the lengths of the matches and of the pieces between them.

    Positions are first counted within blocks of matches and then moved by the
    length of the blocks before, since appending to one array copies it."""
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(Span).alias("spans"))

    def add(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["before"])
        end = begin + F.length(m["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))
        long = F.length(m["value"]) >= least
        return F.struct(end.alias("at"), F.when(long, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    def moved(blocks: Column) -> Column:
        def move(block: Column, i: Column) -> Column:
            by = F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda sum_, b: sum_ + b["at"])
            shift = lambda by_: F.transform(
                block["spans"], lambda s: s.withField("start", s["start"] + by_).withField("end", s["end"] + by_)
            )
            return let(by, shift)

        return F.flatten(F.transform(blocks, move))

    def placed(matches: Column) -> Column:
        parts = F.arrays_zip(matches.alias("match"), F.split(text, pattern).alias("before"), found(group).alias("value"))
        number = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int"))
        block = lambda p: F.transform(number, lambda i: F.aggregate(F.slice(p, i * BLOCK + 1, F.lit(BLOCK)), start, add))
        blocks = let(F.slice(parts, 1, F.size(matches)), block)
        return F.when(F.size(matches) == 0, F.array().cast(Span)).otherwise(let(blocks, moved))

    return let(found(0), placed)


def known_secrets(text: Column) -> Column:
    """Spans (start, end, kind, value) of the known forms, kind by kind."""
    return F.concat(*[_spans(text, *form) for form in KNOWN_FORMS])


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from ``samples`` of
    ``value`` and ``secret`` (boolean).

    Pairs with a character outside the alphabet and NULL rows are ignored; a
    class without samples counts as uniform.  What comes back to the driver is
    one count per class and pair of characters.
    """
    pair = lambda chars: F.arrays_zip(chars.alias("a"), F.slice(chars, F.lit(2), F.size(chars)).alias("b"))
    pairs = F.when(F.length("value") > 1, let(F.split("value", ""), pair))
    rows = samples.where("secret IS NOT NULL").select("secret", F.explode(pairs).alias("p")).groupBy("secret", "p.a", "p.b").count()
    known = rows.where(F.col("a").isin(*ALPHABET) & F.col("b").isin(*ALPHABET)).collect()
    counts = {(r["secret"], r["a"], r["b"]): r["count"] for r in known}
    total = {(s, a): sum(counts.get((s, a, b), 0) for b in ALPHABET) for s in (True, False) for a in ALPHABET}
    p = lambda s, a, b: (counts.get((s, a, b), 0) + smoothing) / (total[s, a] + smoothing * len(ALPHABET))
    return [log(p(True, a, b) / p(False, a, b)) for a in ALPHABET for b in ALPHABET]


def log_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier the string is under the model of random strings."""
    weights = F.split(F.lit(",".join(f"{x:.3f}" for x in model)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda char: F.when(char != "", F.instr(F.lit(ALPHABET), char)))

    def total(code: Column) -> Column:
        pair = lambda a, b: F.coalesce(F.get(weights, (a - 1) * len(ALPHABET) + b - 1), F.lit(0.0))
        pairs = F.zip_with(code, F.slice(code, F.lit(2), F.size(code)), pair)
        return F.aggregate(pairs, F.lit(0.0), lambda acc, weight: acc + weight)

    return let(codes, total)


def samples_of(documents: DataFrame, ordinary_documents: int = 2000) -> DataFrame:
    """Labelled samples from the documents themselves: the values of all known
    secrets, and as ordinary identifiers the words of about
    ``ordinary_documents`` documents, picked by a hash of their text."""
    text = F.coalesce("text", F.lit(""))
    secrets = documents.select(F.explode(known_secrets(text)).alias("s")).select(F.col("s.value"), F.lit(True).alias("secret"))
    every = max(1, documents.count() // ordinary_documents)
    words = documents.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).select(
        F.explode(F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{4,}"), F.lit(0))).alias("value")
    )
    return secrets.unionByName(words.withColumn("secret", F.lit(False)))


def find_secrets(documents: DataFrame, model: list[float], min_log_ratio: float = 10.0) -> DataFrame:
    """``documents`` with ``secrets``, an array of (start, end, kind) by start.

    Kinds are those of the known forms, and ``random`` for other strings of at
    least 16 characters with a letter, outside known secrets, whose
    log-likelihood ratio reaches ``min_log_ratio``.  Positions count code
    points, the end is exclusive.  A NULL or empty text has none.  A column
    named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    order = {kind: i for i, (kind, *_) in enumerate([*KNOWN_FORMS, ("random",)])}
    rank = lambda s: F.element_at(F.create_map(*[F.lit(x) for kv in order.items() for x in kv]), s["kind"])

    def with_random(known: Column) -> Column:
        apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        odd = lambda s: s["value"].rlike("[A-Za-z]") & (log_ratio(s["value"], model) >= min_log_ratio) & apart(s)
        return F.concat(known, F.filter(_spans(text, "random", CANDIDATE), odd))

    def sorted_spans(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    return documents.withColumn("secrets", sorted_spans(let(known_secrets(text), with_random)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each run of overlapping spans (sorted by start) replaced
    by one mark; NULL stays NULL."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        done = F.when(s["start"] >= acc["at"], F.concat(acc["done"], between, F.lit(mark))).otherwise(acc["done"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), done.alias("done"))

    rest = lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, rest))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    documents = table(spark, corpus_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, train(samples_of(documents))).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in KNOWN_FORMS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
