"""Personal data in texts: direct identifiers, and terms that give them away.

Email and IP addresses, payment cards and phone numbers are found by pattern
and check. An information-theoretic step then estimates from the whole corpus
how strongly a word discloses one of these identifiers: among the documents that
hold the word, the share where it stands close to the identifier, before or after it. A word that occurs with
it in several different texts and almost nowhere else names the person as well
as the identifier does, so its occurrences are reported, and removed or replaced
by a general label, too.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.llm.storage import stored

#: Share of a term's documents in which it must stand close to the identifier.
DISCLOSURE = 0.8
#: Different texts that must hold both.
SUPPORT = 4
#: Characters on either side of an identifier whose words may name its owner.
CONTEXT = 80

KINDS = ("email", "ip", "card", "phone")

# Java patterns. A match can only start where the run of its first characters starts or where the last match ended (\G), and
# runs are possessive, so a long run without a match is read once instead of once for each of its characters.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: What a match ``s`` with the reversed digits ``d`` must pass. Luhn: every second digit counts twice, less nine above nine.
_CHECKS = {
    "email": "true",
    "ip": rf"s.value rlike r'^{_BYTE}(?:[.]{_BYTE}){{3}}$'",
    "card": """length(d) between 13 and 19 and aggregate(sequence(1, length(d)), 0, (sum, i) -> sum +
               if(i % 2 = 1, int(substr(d, i, 1)), int(substr(d, i, 1)) * 2 - if(int(substr(d, i, 1)) > 4, 9, 0))) % 10 = 0""",
    "phone": "length(d) between 9 and 15",
}
_SPAN = "start:int,end:int,value:string,context:string"
_WORD_BREAK = r"[^\p{L}\p{N}]+"


def _spans(pattern: str, check: str = "true") -> str:
    """SQL for the checked matches in ``text``, in order: where they start and end (exclusive) in characters, and the text around.

    ``pattern`` is SQL too. The lengths of the matches and of the text between them give the places.
    """
    return f"""
        filter(aggregate(
            transform(array(split(text, {pattern}, -1)), between -> arrays_zip(
                regexp_extract_all(text, {pattern}, 0), slice(between, 1, size(between)), slice(between, 2, size(between))))[0],
            named_struct('at', 0, 'found', cast(array() as array<struct<{_SPAN}>>)),
            (done, p) -> named_struct(
                'at', done.at + length(p.`1`) + coalesce(length(p.`0`), 0),
                'found', if(p.`0` is null, done.found, concat(done.found, array(named_struct(
                    'start', done.at + length(p.`1`), 'end', done.at + length(p.`1`) + length(p.`0`),
                    'value', p.`0`, 'context', concat(right(p.`1`, {CONTEXT}), ' ', left(p.`2`, {CONTEXT}))))))),
            done -> done.found
        ), s -> exists(array(reverse(regexp_replace(s.value, '[^0-9]', ''))), d -> {check}))"""


def identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty), and for each kind the identifiers found by pattern and check."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = {kind: F.expr(_spans(f"r'{_PATTERNS[kind]}'", _CHECKS[kind])) for kind in KINDS}
    none = F.expr(f"cast(array() as array<struct<{_SPAN}>>)")
    # Every identifier but an email address has digits in a row or a plus sign, and those have an @.
    found["email"] = F.when(F.col("text").contains("@"), found["email"]).otherwise(none)
    return texts.withColumns(found)


def disclosing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``term``: words that give an identifier away, by their co-occurrence with it in the whole corpus."""
    entity = F.explode(F.concat(*KINDS)).alias("entity")
    near = found.select("doc_id", F.xxhash64("text").alias("source_text"), entity)
    near = near.select("doc_id", "source_text", "entity.value", F.explode(F.split(F.lower("entity.context"), _WORD_BREAK)).alias("term"))
    together = near.where("length(term) > 1").groupBy("term", "value").agg(
        F.countDistinct("doc_id").alias("together"), F.countDistinct("source_text").alias("texts"))
    together = together.where(f"texts >= {SUPPORT}").groupBy("term").agg(F.max("together").alias("together"))
    everywhere = _terms(documents).groupBy("term").count()
    return together.join(everywhere, "term").where(f"together >= {DISCLOSURE} * count").select("term")


def _terms(documents: DataFrame) -> DataFrame:
    words = F.array_distinct(F.split(F.lower("text"), _WORD_BREAK))
    return documents.select("doc_id", F.explode(words).alias("term"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty), and arrays of spans: ``email``, ``ip``, ``card``, ``phone`` and ``term``.

    A span has ``start`` and ``end`` (exclusive) in characters and its
    ``value``. Spans of one kind don't overlap; those of different kinds may. A
    text without any has empty arrays. Copies of a text are all reported, but
    count once as evidence that a term discloses something. Rows that share a
    ``doc_id`` each get their own spans.
    """
    found = identifiers(documents)
    terms = stored(disclosing_terms(documents, found), "disclosing-terms")
    holders = _terms(documents).join(terms, "term").groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    pattern = r"concat(r'(?iu)(?<![\p{L}\p{N}])(?:', terms, r')(?![\p{L}\p{N}])')"
    none = F.expr(f"cast(array() as array<struct<{_SPAN}>>)")
    spans = F.when(F.col("terms").isNotNull(), F.expr(_spans(pattern))).otherwise(none)
    return found.join(stored(holders, "term-holders"), "doc_id", "left").withColumn("term", spans).drop("terms")


def sanitised_text() -> Column:
    """The text of a row of :func:`find_personal_data` with every span replaced by its kind, like ``<email>``.

    Of overlapping spans the one that starts first counts.
    """
    marked = ", ".join(f"transform({kind}, s -> named_struct('start', s.start, 'end', s.end, 'kind', '{kind}'))" for kind in (*KINDS, "term"))
    return F.expr(f"""aggregate(array_sort(concat({marked})), named_struct('at', 0, 'out', ''),
        (done, s) -> if(s.start < done.at, done, named_struct('at', s.end, 'out',
            concat(done.out, substring(text, done.at + 1, s.start - done.at), '<', s.kind, '>'))),
        done -> concat(done.out, substring(text, done.at + 1)))""")
