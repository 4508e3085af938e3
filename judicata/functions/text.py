"""Column expressions for judgment text: markup, sentences and asides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from judicata.functions import rules as R


def lit_replace(col: Column, search: str, replacement: str) -> Column:
    """Replace every literal occurrence of ``search``."""
    return F.replace(col, F.lit(search), F.lit(replacement))


def strip_markup(body: Column) -> Column:
    """Delete tags (keeping the text between them), ``&#xa0;`` and line
    feeds, and turn ``&middot;`` into a middle dot, in that order."""
    text = F.regexp_replace(body, R.TAG_RE, "")
    text = lit_replace(text, R.NBSP_ENTITY, "")
    text = lit_replace(text, "\n", "")
    return lit_replace(text, R.MIDDOT_ENTITY, R.MIDDOT)


def sentences(text: Column) -> Column:
    """Non-empty pieces of ``text`` between runs of 。, in order."""
    return F.filter(F.split(text, R.SENTENCE_MARK + "+", -1), lambda s: s != "")


def basic_form(sentence: Column) -> Column:
    """Remove round asides: '(' or '（' up to the nearest ')' or '）'."""
    return F.regexp_replace(sentence, R.ROUND_ASIDE_RE, "")


def counsel_form(sentence: Column) -> Column:
    """Basic form without ASCII white space and backslashes."""
    return F.regexp_replace(basic_form(sentence), R.COUNSEL_SPACING_RE, "")


def officer_form(sentence: Column) -> Column:
    """One pass removing white space, backslashes, question marks, U+3000
    and round, curly and square asides."""
    return F.regexp_replace(sentence, R.OFFICER_NOISE_RE, "")


def contains_any(col: Column, words) -> Column:
    cond = None
    for w in words:
        c = F.contains(col, F.lit(w))
        cond = c if cond is None else (cond | c)
    return cond


def ends_with_any(col: Column, words) -> Column:
    cond = None
    for w in words:
        c = F.endswith(col, F.lit(w))
        cond = c if cond is None else (cond | c)
    return cond


def starts_with_any(col: Column, words) -> Column:
    cond = None
    for w in words:
        c = F.startswith(col, F.lit(w))
        cond = c if cond is None else (cond | c)
    return cond


def before_first(col: Column, word: str) -> Column:
    """Text before the first ``word``, or all of it when absent."""
    return F.substring_index(col, word, 1)


def after_last(col: Column, word: str) -> Column:
    """Text after the last ``word``, or all of it when absent."""
    return F.substring_index(col, word, -1)


def before_last(col: Column, word: str) -> Column:
    """Text before the last ``word``; the caller checks that it occurs."""
    return F.substring(col, F.lit(1),
                       F.length(col) - F.length(F.substring_index(col, word, -1)) - len(word))


def after_first(col: Column, word: str) -> Column:
    """Text after the first ``word``; the caller checks that it occurs."""
    return F.substring(col, F.instr(col, word) + len(word), F.lit(1 << 30))


def first_true_index(flags: Column) -> Column:
    """1-based position of the first true element of a boolean array, 0 if none."""
    return F.array_position(flags, True)


def explode_rows(df, array_col, alias: str, *keep, pos: str | None = None):
    """One row per element of ``array_col``, keeping the ``keep`` columns.

    Uses the outer generator and drops the NULL row of an empty array above
    the generator.  A plain explode would make the optimizer infer a
    ``size(array) > 0`` filter and push it below the projections that build
    the array, computing the whole array expression a second time there.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    if pos:
        out = df.select(*keep, F.posexplode_outer(arr).alias(pos, alias)).where(F.col(pos).isNotNull())
        return out.withColumn(pos, F.col(pos).cast("int"))
    marked = F.transform(arr, lambda x: F.struct(F.lit(True).alias("__present"), x.alias("v")))
    return (df.select(*keep, F.explode_outer(marked).alias("__e"))
            .where(F.col("__e.__present").isNotNull())
            .select(*keep, F.col("__e.v").alias(alias)))


def where_once(df, cond):
    """``df.where(cond)`` with ``cond`` evaluated once, above the projections.

    A plain filter on a computed column is pushed below the projection that
    computes it, so the optimizer substitutes the whole expression into the
    filter and evaluates it twice.  Expressing the filter as a generator of
    zero or one row keeps it where it is.
    """
    cols = df.columns
    one = F.when(cond, F.array(F.lit(True)))
    return (df.select(*cols, F.explode_outer(one).alias("__keep"))
            .where(F.col("__keep").isNotNull()).select(*cols))


def fence(df):
    """Re-emit ``df``'s columns through a one-row generator.

    Filters written later, and the not-null filters the optimizer infers
    from joins, cannot be pushed below a generator's own output.  Ending an
    expensive per-document projection with a fence keeps the optimizer from
    substituting the projection into such filters, which would evaluate the
    whole text pipeline again.
    """
    cols = df.columns
    row = F.array(F.struct(*[F.col(c) for c in cols]))
    return df.select(F.explode_outer(row).alias("__row")).select(*[F.col("__row." + c).alias(c) for c in cols])
