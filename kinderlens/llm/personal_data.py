"""Personal data in texts: direct identifiers, and terms that give them away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found
by pattern. A name, a street or a nickname that keeps turning up in documents
with one particular identifier reveals it even where the identifier itself is masked.
How much it reveals is estimated from the whole corpus: the mutual information
of term and identifier, as a share of the identifier's own information, is

    log(P(term, identifier) / (P(term) * P(identifier))) / -log(P(identifier))

It is 1 for a term that occurs with one identifier only and 0 for a term that
is independent of it. Terms above ``max_disclosure`` are personal data too.

Everything is a DataFrame expression; positions count characters from 0, ends
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinderlens.llm.distinct_texts import distinct_texts
from kinderlens.llm.storage import stored

# A match may begin after a character that it could not contain, or right after the last match (\G).
# That is where the leftmost match begins anyway, and it keeps long runs from being tried at every character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every match of a kind contains. Most texts lack it and are done.
_NEEDED = {"email": r"contains(text, '@')", "ip": r"text rlike r'[0-9][.][0-9]+[.][0-9]'",
           "card": r"text rlike r'(?:[0-9][\x20-]?){15}[0-9]'", "phone": r"text rlike r'[+][0-9]'"}
_NO_MATCHES = "cast(array() as array<struct<gap: string, hit: string>>)"
TERM = r"\p{L}[\p{L}\p{M}'-]*+"
_RUN_WORDS = 3  # short enough for copies in which every tenth word was changed
_COPY_PERCENT = 50
_SLOTS = 1 << 20

_DIGITS = "regexp_replace({m}, '[^0-9]', '')"
_LUHN = ("aggregate(sequence(1, length({d})), 0, (sum, i) -> sum + cast(substring({d}, -i, 1) as int) * (2 - i % 2)"
         " - if(i % 2 = 0 and substring({d}, -i, 1) > '4', 9, 0)) % 10 = 0")
_VALID = {
    "email": "true",
    "ip": "forall(split({m}, '[.]'), p -> lpad(ltrim('0', p), greatest(3, length(ltrim('0', p))), '0') <= '255'"
          " and length(ltrim('0', p)) <= 3)",
    "card": f"length({_DIGITS}) between 16 and 19 and {_LUHN.format(d=_DIGITS)}",
    "phone": f"length({_DIGITS}) between 8 and 15",
}
_RUN = 256


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'" if "'" not in pattern else 'r"' + pattern + '"'


def _matches(pattern: str, text: str = "text") -> Column:
    """All matches as (text before it since the last match, match)."""
    p = _quoted(pattern)
    return F.expr(f"zip_with(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0), (gap, hit) -> struct(gap, hit))")


def _spans(matches: str) -> str:
    """Positions of matches, summed up in runs so that a text full of them costs no quadratic copying."""
    place = f"""aggregate(slice({matches}, run * {_RUN} + 1, {_RUN}),
        struct(aggregate(slice({matches}, 1, run * {_RUN}), 0, (n, m) -> n + length(m.gap) + length(m.hit)) as at,
               cast(array() as array<struct<start: int, end: int, hit: string>>) as spans),
        (s, m) -> struct(s.at + length(m.gap) + length(m.hit) as at,
                         concat(s.spans, array(struct(s.at + length(m.gap) as start, s.at + length(m.gap) + length(m.hit) as end, m.hit as hit))) as spans),
        s -> s.spans)"""
    return f"flatten(transform(sequence(0, size({matches}) div {_RUN}), run -> {place}))"


def _known(matches: str) -> str:
    """Matches without the rest of the text after the last one."""
    return f"filter({matches}, m -> m.hit is not null)"


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Adds, for each kind in ``PATTERNS``, the array column ``<kind>_spans`` of (start, end, hit):
    the leftmost matches that do not overlap, without those that fail the kind's test."""
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(f"{kind}_matches", F.when(F.expr(_NEEDED[kind]), _matches(pattern)).otherwise(F.expr(_NO_MATCHES)))
    for kind in PATTERNS:
        docs = docs.withColumn(f"{kind}_matches", F.expr(_known(f"{kind}_matches")))
    for kind in PATTERNS:
        valid = _VALID[kind].format(m="s.hit")
        docs = docs.withColumn(f"{kind}_spans", F.expr(
            f"if(size({kind}_matches) = 0, cast(array() as array<struct<start: int, end: int, hit: string>>),"
            f" filter({_spans(f'{kind}_matches')}, s -> {valid}))"))
    return docs.drop(*[f"{kind}_matches" for kind in PATTERNS])


def _terms(text: str) -> str:
    return f"array_distinct(regexp_extract_all(lower({text}), {_quoted(TERM)}, 0))"


def _coarse(column: str) -> Column:
    """One of ``_SLOTS`` numbers for a value, so that their distinct ones are few enough to send to every task."""
    return F.pmod(F.xxhash64(column), F.lit(_SLOTS))


def _may_match(column: str, values: DataFrame) -> DataFrame:
    """The slots that ``values`` take, at most ``_SLOTS`` rows. Rows in none of them match nothing and needn't travel."""
    return F.broadcast(values.select(_coarse(column).alias("slot")).distinct())


def revealing_terms(found: DataFrame, max_disclosure: float = 0.8, max_chance: float = 0.01) -> DataFrame:
    """(``term``) of all terms that disclose more than ``max_disclosure`` of some identifier, from texts with
    the spans of ``find_identifiers``.

    A term and an identifier occur together when one document holds both, however far apart. Copies and
    near copies that hold the same identifier count as one document, so they prove nothing; a notice or footer
    that documents share doesn't make them copies. Every
    identifier found in two documents or more is considered. If terms were spread at random, ``max_chance``
    pairs at most in the whole corpus would occur together as often as those returned: the chance
    of one pair is bounded by Chernoff's inequality and multiplied by the number of pairs. An identifier may
    have any number of such terms: a name, an address and an employer take many words.
    """
    every = F.expr("concat({})".format(", ".join(f"{k}_spans" for k in PATTERNS)))
    outside = f"regexp_replace(text, {_quoted(PATTERNS['email'])}, ' ')"  # no other identifier has letters
    holders = stored(found.where(F.size(every) > 0).select(
        F.xxhash64("text").alias("of"), F.array_distinct(F.transform(every, lambda s: F.lower(s["hit"]))).alias("identifiers"),
        F.expr(_terms(outside)).alias("terms"), "text"), "holders")
    # exact copies count once
    texts = stored(holders.groupBy("of").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("identifiers", "terms", "text")).alias("t")).select(
        "of", "copies", "t.*"), "distinct-holders")
    held = texts.select("of", "copies", F.explode("identifiers").alias("identifier"))
    # identifiers that the same documents hold, such as those of a log, share a label: copies are looked for once
    recurring = stored(held.groupBy("identifier").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("of").alias("x"), F.sum(F.pmod(F.xxhash64("of"), F.lit(1 << 32))).alias("s")).where("n > 1").select(
        "identifier", F.xxhash64("n", "x", "s").alias("label")), "recurring")
    held = stored(held.join(recurring, "identifier"), "identifiers")
    labels = held.select("label", F.col("of").alias("doc_id")).distinct()
    compared = stored(texts.join(held.select("of").distinct(), "of", "left_semi").select(F.col("of").alias("doc_id"), "text"), "compared")
    distinct = stored(distinct_texts(compared, labels, _COPY_PERCENT, _RUN_WORDS).withColumnRenamed("doc_id", "of"), "distinct-identifiers")
    identifiers = recurring.join(distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n_identifier")).where("n_identifier > 1"), "label").drop("label")
    beside = held.join(identifiers, "identifier", "left_semi").join(
        distinct.withColumn("counts", F.lit(1)), ["label", "of"], "left").join(texts.select("of", "terms"), "of").select(
        "identifier", "counts", "copies", F.explode("terms").alias("term"))
    pairs = stored(beside.groupBy("identifier", "term").agg(
        F.count("counts").alias("n_both"), F.sum("copies").alias("n_copies")), "beside")
    total = stored(found.agg(F.count(F.lit(1)).alias("n")).crossJoin(pairs.agg(F.count(F.lit(1)).alias("n_pairs"))), "total")
    share = F.expr("ln(n_both * double(n) / (n_term * double(n_identifier))) / ln(greatest(n, n_identifier + 1) / double(n_identifier))")
    # n_both of n_identifier documents hold the term, where n_term of n do in general
    chance = F.expr("""ln(n_pairs) - n_both * ln(n_both * double(n) / (n_identifier * double(n_term)))
        - if(n_both = n_identifier, 0, (n_identifier - n_both) * ln((1 - n_both / n_identifier) / (1 - least(n_term, n - 1) / n)))""")

    def disclosing(pairs: DataFrame, frequency: DataFrame) -> DataFrame:
        return pairs.join(frequency, "term").join(F.broadcast(total)).withColumn(
            "n_term", F.expr("greatest(n_term - n_copies + n_both, n_both)")).where((share > max_disclosure) & (chance < F.log(F.lit(max_chance))))

    # a term that is too common among texts with identifiers is too common among all, where it needn't be counted
    at_least = texts.select("copies", F.explode(F.expr(_terms("text"))).alias("term")).groupBy("term").agg(F.sum("copies").alias("n_term"))
    together = stored(disclosing(pairs.where("n_both > 1").join(identifiers, "identifier"), at_least).drop("n_term", "n", "n_pairs"), "together")
    # only terms that may be among these are counted, and summed up per task first
    frequency = found.select(F.explode(F.expr(_terms("text"))).alias("term")).join(
        _may_match("term", together), _coarse("term") == F.col("slot"), "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    return stored(disclosing(together, frequency).select("term").distinct(), "revealing")


def find_personal_data(docs: DataFrame, carry: list[str], max_disclosure: float = 0.8, max_chance: float = 0.01) -> DataFrame:
    """``row`` (the columns ``carry``), ``text``, one ``<kind>_spans`` array per kind and ``term_spans``.

    A null text counts as empty and has no spans. Every input row is returned once. Terms are found in
    all documents, also in those that do not hold the identifier. Only texts that may hold such terms travel.
    """
    packed = docs.select(F.struct(*carry).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    terms = revealing_terms(find_identifiers(packed.select("text")), max_disclosure, max_chance)
    holding = packed.select(F.xxhash64("text").alias("of"), F.explode(F.expr(_terms("text"))).alias("term")).join(
        _may_match("term", terms), _coarse("term") == F.col("slot"), "left_semi").join(
        terms, "term", "left_semi").groupBy("of").agg(F.collect_set("term").alias("terms"))
    holding = stored(holding, "holding")
    keyed, holders = packed.withColumn("of", F.xxhash64("text")), _may_match("of", holding)
    none = "cast(array() as array<struct<start: int, end: int, hit: string>>)"
    words = _known(f"zip_with(split(text, {_quoted(TERM)}, -1), regexp_extract_all(text, {_quoted(TERM)}, 0), (gap, hit) -> struct(gap, hit))")
    # spans are found ahead of a join, so that columns computed from them later don't find them again
    without = find_identifiers(keyed).join(holders, _coarse("of") == F.col("slot"), "left").where("slot is null").drop("of", "slot").withColumn(
        "term_spans", F.expr(none))
    few = find_identifiers(keyed.join(holders, _coarse("of") == F.col("slot"), "left_semi")).join(holding, "of", "left").drop("of").withColumn(
        "words", F.when(F.col("terms").isNull(), F.expr(_NO_MATCHES)).otherwise(F.expr(words))).withColumn(
        "term_spans", F.expr(f"filter({_spans('words')}, s -> array_contains(terms, lower(s.hit)))")).drop("terms", "words")
    few = few.withColumn("term_spans", F.coalesce("term_spans", F.expr(none)))
    return without.unionByName(few)


def span_list(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, by kind as given, then position, joined by commas."""
    return F.concat_ws(",", *[
        F.expr(f"transform({kind}_spans, s -> concat_ws(':', '{kind}', s.start, s.end))") for kind in kinds])


def mask_personal_data() -> Column:
    """The text with every span of ``find_personal_data`` replaced by its kind in brackets, such as
    ``[email]``; overlapping spans become one, named after the first."""
    every = "array_sort(concat({}))".format(", ".join(
        f"transform({k}_spans, s -> struct(s.start as start, s.end as end, '{k}' as kind))" for k in (*PATTERNS, "term")))
    pieces = f"""aggregate({every}, struct(0 as at, cast(array() as array<string>) as out),
        (a, s) -> if(s.start < a.at, struct(greatest(a.at, s.end) as at, a.out as out),
            struct(s.end as at, concat(a.out, array(substring(text, a.at + 1, s.start - a.at), concat('[', s.kind, ']'))) as out)),
        a -> concat(array_join(a.out, ''), substring(text, a.at + 1)))"""
    return F.expr(f"if({' + '.join(f'size({k}_spans)' for k in (*PATTERNS, 'term'))} = 0, text, {pieces})")
