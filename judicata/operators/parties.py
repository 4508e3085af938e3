"""Parties and cause of action.

Per document, everything up to the party list is array work on the
preamble: role words, name cleaning, filtering and the cause phrase (no
shuffle).  Typing a party needs the company and surname dictionaries; the
candidate parties are exploded into small rows, typed with broadcast hash
joins against the (fixed-size, size-checked) dictionaries and gathered back
per line with one shuffle of those small rows.  Cause matching is two-way
containment: each line's phrase row meets the taxonomy in a hash join on
pieces of two characters, and the best candidate is picked in the same
regroup, so the text pipeline runs once and only small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.operators import documents as D

KEY = ["source_file", "line_no"]

PARTIES_TYPE = "array<struct<role:string,name:string,party_type:string>>"


# ------------------------------------------------------------ P1, P2, P3 --

def role_and_segment(basic: Column) -> tuple[Column, Column]:
    """First role word of a sentence and the text up to the next one."""
    role = F.regexp_extract(basic, R.ROLE_RE, 0)
    segment = F.get(F.split(basic, R.ROLE_RE, -1), 1)
    return role, segment


def name_step1(segment: Column) -> Column:
    """Cut at the first '，', delete ： ? : ˙ ； and the digits 1-9."""
    return F.regexp_replace(T.before_first(segment, "，"), R.PARTY_NAME_DELETE_RE, "")


def name_step2(n1: Column) -> Column:
    """Cut at '('; shorten long company names to their first 公司."""
    return T.before_first(n1, "(")


def name_step2b(n2: Column) -> Column:
    long_company = (F.length(n2) > R.LONG_COMPANY_NAME_CHARS) & ~T.contains_any(n2, R.COMPANY_BRANCH_WORDS)
    return F.when(long_company, F.concat(T.before_first(n2, "公司"), F.lit("公司"))).otherwise(n2)


def name_step3(base: Column) -> Column:
    """Delete 户 from a household name longer than 2."""
    return F.when(F.endswith(base, F.lit(R.HOUSEHOLD_SUFFIX)) & (F.length(base) > 2),
                  T.lit_replace(base, R.HOUSEHOLD_SUFFIX, "")).otherwise(base)


def keep_party_name(pre_name: Column, name: Column) -> Column:
    """False for name lists, agents, masked or garbled names and bad lengths."""
    n = F.length(pre_name)
    return (~T.contains_any(pre_name, R.PARTY_NAME_REJECT_WORDS)
            & (n <= R.MAX_PARTY_NAME_CHARS) & (n >= R.MIN_PARTY_NAME_CHARS) & (name != ""))


def with_party_mentions(docs: DataFrame) -> DataFrame:
    """Add ``mentions``: one struct per preamble sentence holding a role word.

    Fields: sentence_no, role, segment, split_name, pre_name, name, keep.
    Each cleaning step is its own ``transform`` so no intermediate value is
    recomputed inside a nested expression.
    """
    m = F.transform(F.col("preamble"), lambda s, i: F.struct(
        i.cast("int").alias("sentence_no"), T.basic_form(s).alias("basic")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"),
        role_and_segment(x["basic"])[0].alias("role"),
        role_and_segment(x["basic"])[1].alias("segment")))
    m = F.filter(m, lambda x: x["role"] != "")
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        name_step1(x["segment"]).alias("n1")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        x["n1"].alias("n1"), name_step2(x["n1"]).alias("n2")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        x["n1"].alias("n1"),
        F.when(F.length(x["segment"]) > 2, name_step2b(x["n2"])).alias("split_name")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        x["split_name"].alias("split_name"),
        name_step3(F.coalesce(x["split_name"], x["n1"])).alias("n3")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        x["split_name"].alias("split_name"), T.before_first(x["n3"], ",").alias("pre_name")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        x["split_name"].alias("split_name"), x["pre_name"].alias("pre_name"),
        T.before_first(x["pre_name"], "（").alias("name")))
    m = F.transform(m, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["segment"].alias("segment"),
        x["split_name"].alias("split_name"), x["pre_name"].alias("pre_name"), x["name"].alias("name"),
        keep_party_name(x["pre_name"], x["name"]).alias("keep")))
    return docs.withColumn("mentions", m)


# -------------------------------------------------------------------- P5 --

def with_cause_phrase(docs: DataFrame) -> DataFrame:
    """Add ``phrase``: the anchor text between the last party name and 一案.

    Needs ``sentences``, ``anchor_no`` and ``mentions``.
    """
    anchor_raw = F.get(F.col("sentences"), F.col("anchor_no"))
    docs = docs.withColumn("anchor_basic", T.basic_form(anchor_raw))
    basic = F.col("anchor_basic")
    has_word = F.contains(basic, F.lit(R.ANCHOR_WORD))
    docs = docs.withColumn("head", F.when(
        has_word, F.concat(T.before_first(basic, R.ANCHOR_WORD), F.lit(R.ANCHOR_WORD))))
    names = F.filter(F.transform(F.col("mentions"), lambda x: x["split_name"]),
                     lambda n: n.isNotNull() & (n != ""))
    head = F.col("head")
    tails = F.transform(names, lambda n: F.call_function("substring_index", head, n, F.lit(-1)))
    shortest = F.aggregate(tails, head, lambda acc, t: F.when(F.length(t) < F.length(acc), t).otherwise(acc))
    docs = docs.withColumn("__phrase", F.regexp_replace(shortest, R.ANCHOR_WORD + "\\z", ""))
    phrase = F.col("__phrase")
    void = F.contains(anchor_raw, F.lit(R.ANONYMOUS_PARTY_WORD)) | ~has_word | (phrase == "")
    return (docs.withColumn("phrase", F.when(F.col("anchor_no").isNotNull() & ~void, phrase))
            .drop("anchor_basic", "head", "__phrase"))


# -------------------------------------------------------------------- P6 --

def _pieces(text: Column) -> Column:
    """Every distinct character and pair of neighbouring characters."""
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.array(F.call_function("substring", text, i, F.lit(1)), F.call_function("substring", text, i, F.lit(2))))))


def with_cause_candidates(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Left-join rows holding a ``phrase`` to every taxonomy name it contains or
    that contains it (adds ``cand_level``, ``cand_cause``).

    Text that contains another also holds its first two characters.  These
    are the join key, once for each direction, so the join is a hash join whatever the
    taxonomy's size.  A row is repeated for each piece of its phrase, with or
    without a candidate; a row with a NULL phrase stays single.
    """
    phrase, name = F.col("phrase"), F.col("cause")

    def keys(starts: Column, inside: Column) -> Column:
        return F.concat(F.transform(starts, lambda k: F.concat(F.lit("<"), k)),
                        F.transform(inside, lambda k: F.concat(F.lit(">"), k)))

    def first(text: Column) -> Column:
        return F.array(F.substring(text, 1, 2))

    tax = taxonomy.select(F.col("level").alias("cand_level"), name.alias("cand_cause"),
                          F.explode(keys(first(name), _pieces(name))).alias("__name_key"))
    keyed = rows.withColumn("__key", F.explode_outer(F.when(phrase.isNotNull(), keys(_pieces(phrase), first(phrase)))))
    near = F.contains(tax["cand_cause"], keyed["phrase"]) | F.contains(keyed["phrase"], tax["cand_cause"])
    return keyed.join(tax, (keyed["__key"] == tax["__name_key"]) & near, "left").drop("__key", "__name_key")


def best_cause() -> Column:
    """Aggregate picking the best candidate: deepest level, then an exact
    match, then the longest name, then the smallest name."""
    rank = F.struct((-F.col("cand_level")).alias("neg_level"),
                    (F.col("cand_cause") != F.col("phrase")).alias("not_exact"),
                    (-F.length("cand_cause")).alias("neg_len"), F.col("cand_cause").alias("cause"),
                    F.col("cand_level").alias("level"))
    return F.min(F.when(F.col("cand_cause").isNotNull(), rank))


def match_cause(phrases: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``cause`` and ``cause_level`` to each row holding a ``phrase``.

    One output row per input row; the rows are grouped back on all their
    own columns after the candidate join.
    """
    cols = phrases.columns
    cands = with_cause_candidates(phrases, taxonomy)
    return (cands.groupBy(*cols).agg(best_cause().alias("best"))
            .select(*cols, F.col("best.cause").alias("cause"), F.col("best.level").cast("int").alias("cause_level")))


def causes_in_titles(titles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(doc_id, title_cause): the taxonomy name that each title contains, white space apart.

    Of several, the deepest counts, then the longest, then the smallest.
    """
    phrase = F.regexp_replace("title", R.TITLE_SPACE_RE, "")
    near = with_cause_candidates(titles.select("doc_id", phrase.alias("phrase")), taxonomy)
    rank = F.struct(-F.col("cand_level"), -F.length("cand_cause"), F.col("cand_cause").alias("cause"))
    best = F.min(F.when(F.contains("phrase", "cand_cause"), rank))
    return near.groupBy("doc_id").agg(best.alias("best")).select("doc_id", F.col("best.cause").alias("title_cause"))


# -------------------------------------------------------------------- P4 --

def classify_party_rows(rows: DataFrame, surnames: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``party_type`` to rows holding a ``name``.

    Left joins against the dictionaries: the company list on the
    whole name, the surname list on the name's 1-, 2- and 3-character
    prefixes.
    """
    comp = companies.select(F.col("company").alias("__company")).withColumn("__is_company", F.lit(True))
    out = rows.join(comp, rows["name"] == comp["__company"], "left").drop("__company")
    sn = surnames.select("surname", "n_chars")
    for k in (1, 2, 3):
        side = (sn.where(F.col("n_chars") == k).select(F.col("surname").alias(f"__s{k}"))
                .withColumn(f"__is_s{k}", F.lit(True)))
        out = out.join(side, F.substring(out["name"], 1, k) == side[f"__s{k}"], "left").drop(f"__s{k}")
    surname_hit = F.coalesce(F.col("__is_s1"), F.col("__is_s2"), F.col("__is_s3"), F.lit(False))
    ptype = (F.when(F.coalesce(F.col("__is_company"), F.lit(False)), F.lit(R.PARTY_TYPE_LABELLED))
             .when(T.ends_with_any(F.col("name"), R.GOVERNMENT_SUFFIXES), F.lit(R.PARTY_TYPE_GOVERNMENT))
             .when((F.length("name") <= R.MAX_PERSON_NAME_CHARS) & surname_hit, F.lit(R.PARTY_TYPE_PERSON))
             .otherwise(F.lit(R.PARTY_TYPE_PRIVATE)))
    return (out.withColumn("party_type", F.when(F.col("name").isNotNull(), ptype))
            .drop("__is_company", "__is_s1", "__is_s2", "__is_s3"))


# --------------------------------------------------------------- frames --

def party_frame(judgments: DataFrame) -> DataFrame:
    """Per line: sentences, preamble, mentions and the cause phrase."""
    docs = D.with_preamble(D.with_sentences(judgments))
    docs = with_party_mentions(docs)
    docs = with_cause_phrase(docs)
    return T.fence(docs.select(*KEY, "doc_id", "n_sentences", "anchor_no", "mentions", "phrase"))


def mention_rows(frame: DataFrame) -> DataFrame:
    """One row per preamble sentence holding a role word."""
    return (frame.select(*KEY, "doc_id", F.explode_outer("mentions").alias("m")).where(F.col("m").isNotNull())
            .select(*KEY, "doc_id", "m.*"))


PARTY_CANDIDATES_TYPE = "array<struct<sentence_no:int,role:string,name:string>>"


def line_entries(frame: DataFrame, extra: dict | None = None) -> DataFrame:
    """Explode each line into its party candidates plus one line row.

    Party rows carry sentence_no, role and name; the line row carries the
    cause phrase and the ``extra`` per-line columns.  Everything for one line
    then travels through the dictionary joins and a single regroup, so the
    text pipeline above runs once.
    """
    extra = extra or {}
    eligible = F.col("n_sentences") >= R.MIN_SENTENCES_FOR_PARTIES
    kept = F.filter(F.col("mentions"), lambda x: x["keep"])
    cands = F.when(eligible, F.transform(kept, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["role"].alias("role"), x["name"].alias("name")))) \
        .otherwise(F.array().cast(PARTY_CANDIDATES_TYPE))
    phrase = F.when(eligible, F.col("phrase"))
    small = frame.select(*KEY, "doc_id", cands.alias("cands"), phrase.alias("line_phrase"),
                         *[c.alias(n) for n, c in extra.items()])
    extra_types = {f.name: f.dataType.simpleString() for f in small.schema.fields if f.name in extra}

    def null_extra():
        return [F.lit(None).cast(t).alias(n) for n, t in extra_types.items()]

    party_rows = F.transform("cands", lambda p: F.struct(
        p["sentence_no"].alias("sentence_no"), p["role"].alias("role"), p["name"].alias("name"),
        F.lit(None).cast("string").alias("phrase"), *null_extra()))
    line_row = F.array(F.struct(
        F.lit(None).cast("int").alias("sentence_no"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("name"), F.col("line_phrase").alias("phrase"),
        *[F.col(n).alias(n) for n in extra_types]))
    rows = T.explode_rows(small, F.concat(party_rows, line_row), "e", *KEY, "doc_id")
    return rows.select(*KEY, "doc_id", "e.*")


def gather_lines(typed: DataFrame, extra_cols=()) -> DataFrame:
    """Group exploded line entries back into one row per line."""
    entry = F.when(F.col("name").isNotNull(), F.struct("sentence_no", "role", "name", "party_type"))
    aggs = [F.collect_list(entry).alias("plist"), best_cause().alias("best")]
    aggs += [F.first(c, ignorenulls=True).alias(c) for c in extra_cols]
    grouped = typed.groupBy(*KEY, "doc_id").agg(*aggs)
    parties = F.transform(F.array_sort(F.col("plist")), lambda x: F.struct(
        x["role"].alias("role"), x["name"].alias("name"), x["party_type"].alias("party_type")))
    return grouped.select(*KEY, "doc_id", F.col("best.cause").alias("cause"),
                          F.col("best.level").cast("int").alias("cause_level"), parties.alias("parties"),
                          *extra_cols)


def case_party_rows(judgments: DataFrame, taxonomy: DataFrame, surnames: DataFrame,
                    companies: DataFrame) -> DataFrame:
    """``case_parties`` plus ``cause_level``, the taxonomy level of the cause."""
    rows = line_entries(party_frame(judgments))
    typed = with_cause_candidates(classify_party_rows(rows, surnames, companies), taxonomy)
    return gather_lines(typed)


def case_parties(judgments: DataFrame, taxonomy: DataFrame, surnames: DataFrame,
                 companies: DataFrame) -> DataFrame:
    """Typed parties and matched cause, one row per kept judgment line."""
    return case_party_rows(judgments, taxonomy, surnames, companies).drop("cause_level")
