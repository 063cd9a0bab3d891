"""Credentials in text, found through a trigram index.

Each rule's regular expression implies which three-letter sequences a match
must hold, as alternatives of sequences that all have to occur. The documents'
postings for these sequences are intersected, and only documents that satisfy a
rule's alternatives are searched with its expression. A rule without mandatory
sequences is searched in every document.

All steps are built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = "\0"  # text that an expression leaves open
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)


def mandatory_texts(pattern: str) -> list[str]:
    """Alternatives of what a match holds, with gaps where the expression leaves the text open."""
    def join(left: list[str], right: list[str]) -> list[str]:
        return [a + b for a in left for b in right] if len(left) * len(right) <= MAX_ALTERNATIVES else [a + GAP for a in left]

    def walk(parts) -> list[str]:
        texts = [""]
        for op, value in parts:
            match str(op):
                case "LITERAL":
                    step = [chr(value)]
                case "SUBPATTERN":
                    step = walk(value[-1])
                case "BRANCH":
                    step = [x for branch in value[1] for x in walk(branch)]
                case "AT":
                    step = [""]
                case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                    least, most, inner = value
                    inner = walk(inner)
                    step = ["", *inner] if (least, most) == (0, 1) else inner if (least, most) == (1, 1) else [x + GAP for x in inner] if least else [GAP]
                case _:
                    step = [GAP]
            texts = join(texts, list(dict.fromkeys(step)))
        return texts

    return walk(regex_parser.parse(pattern))


def trigram_query(pattern: str) -> list[list[str]]:
    """Boolean query: any of the lists, all sequences of a list, in lower case. Empty if a match may hold none."""
    clauses = []
    for text in mandatory_texts(pattern):
        parts = text.lower().split(GAP)
        grams = sorted({p[i:i + 3] for p in parts for i in range(len(p) - 2)})
        if not grams:
            return []
        if grams not in clauses:
            clauses.append(grams)
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``candidate_id`` and ``kinds``: the rules whose trigram query the document satisfies."""
    clauses = [(rule.kind, n, gram, len(grams)) for rule in rules
               for n, grams in enumerate(trigram_query(rule.pattern)) for gram in grams]
    grams = sorted({c[2] for c in clauses})
    # The lower-case text is a column of its own, so it is made once per text and not once per sequence.
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in grams])) if grams else F.array().cast("array<string>")
    postings = docs.select("doc_id", F.lower("text").alias("lower")).select("doc_id", F.explode(held).alias("gram"))
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, size int")
    return (postings.distinct().join(F.broadcast(wanted), "gram").groupBy("doc_id", "kind", "clause", "size").count()
            .where("count = size").groupBy(F.col("doc_id").alias("candidate_id")).agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Matches of a rule as (start, number, end, kind) in characters, from the lengths of the text between them."""
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    steps = F.zip_with(F.zip_with(between, whole, lambda a, b: F.struct(F.length(a).alias("skip"), F.length(b).alias("size"))),
                       part, lambda s, p: F.struct(s["skip"].alias("skip"), s["size"].alias("size"), F.length(p).alias("held")))
    span = "array<struct<start:int,number:int,end:int,kind:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(done: Column, s: Column) -> Column:
        begin = done["at"] + s["skip"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        found = F.array(F.struct(begin.alias("start"), F.lit(number).alias("number"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(s["held"] >= rule.least, F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(steps, start, step, lambda done: done["spans"])
    return F.when(F.size(whole) > 0, found).otherwise(F.array().cast(span))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Secrets in every whole text.

    Adds ``secrets``: (start, number, end, kind) in characters, end exclusive,
    by start and then in the order of the rules. Matches of one rule never
    overlap; the leftmost comes first. Null and empty texts hold none. Rows
    repeated under one ID are all searched. A column named ``secrets`` is replaced.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    given = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    found = docs.toDF(*given.values()).join(candidates(docs, indexed).hint("shuffle_hash"), F.col(given["doc_id"]).eqNullSafe(F.col("candidate_id")), "left")
    text = F.coalesce(given["text"], F.lit(""))
    none = F.array().cast("array<struct<start:int,number:int,end:int,kind:string>>")
    spans = [_spans(text, r, n) if r not in indexed else F.when(F.array_contains("kinds", r.kind), _spans(text, r, n)).otherwise(none)
             for n, r in enumerate(rules)]
    return found.select(*[F.col(g).alias(c) for c, g in given.items() if c != "secrets"], F.array_sort(F.concat(*spans)).alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
