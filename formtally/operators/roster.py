"""Roster operators: parse the roster file, clean its keys and check load rules.

The roster is the external company list a report is limited to.  It is keyed
by a reference (``ref``) and matched to the platform by taxpayer number.  Whole-
roster decisions (is every ref an integer? where is the header?) are scalar
subqueries: Spark computes one value in a separate job and ships it to every
task, so nothing is collected to the Python driver and no row is copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.functions.inn import digits_integer, guarded, is_blank, signed_integer, trim_spaces
from formtally.functions.names import fold_case_nfkc

REF_HEADER = "Ссылка"
INN_HEADER = "ИНН"
MAX_REF_LENGTH = 255

# Stands for a comma between fields while a line is taken apart.
_BETWEEN = "\u001e\u001f"


def split_csv_line(line: Column) -> Column:
    """CSV fields of one line: comma separated, double-quote enclosure, doubled quotes
    inside; values unquoted and not trimmed.

    The line is walked from quote to quote, whatever the length of a field.  A quote opens a
    field only at its start; elsewhere in an unquoted field it is a plain character."""
    pieces = F.split(line, '"', -1)

    def outside(piece: Column) -> Column:
        return F.replace(piece, F.lit(","), F.lit(_BETWEEN))

    def state(text: Column, quoted: Column, closed: Column) -> Column:
        return F.struct(text.alias("text"), quoted.alias("quoted"), closed.alias("closed"))

    def step(so_far: Column, piece: Column) -> Column:
        text = so_far["text"]
        doubled = so_far["closed"]
        opens = (text == "") | text.endswith(_BETWEEN)
        return F.when(so_far["quoted"], state(F.concat(text, outside(piece)), F.lit(False), piece == "")) \
            .when(doubled, state(F.concat(text, F.lit('"'), piece), F.lit(True), F.lit(False))) \
            .when(opens, state(F.concat(text, piece), F.lit(True), F.lit(False))) \
            .otherwise(state(F.concat(text, F.lit('"'), outside(piece)), F.lit(False), F.lit(False)))

    start = state(outside(pieces[0]), F.lit(False), F.lit(False))
    walked = F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), start, step)
    return F.split(walked["text"], _BETWEEN, -1)


def _strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^\ufeff", "")


def roster_by_name(lines: DataFrame) -> DataFrame:
    """Parse raw roster lines, finding the ref and INN columns by header name.

    ``lines`` has ``line_no, line``; the least line_no is the header (a leading
    byte-order mark is ignored).  Blank lines are skipped.  The job fails when a
    header is missing or a data line has another field count than the header.
    Columns: line_no, ref, inn."""
    first = lines.agg(F.min("line_no")).scalar()
    header = lines.where(F.col("line_no") == first).select(
        split_csv_line(_strip_bom(F.col("line"))).alias("fields")
    )
    fields = header.scalar()
    ref_pos = F.array_position(fields, REF_HEADER)
    inn_pos = F.array_position(fields, INN_HEADER)
    body = lines.where((F.col("line_no") != first) & ~is_blank("line"))
    parsed = body.select("line_no", split_csv_line(F.col("line")).alias("f"))
    checked = parsed.select(
        "line_no",
        F.when(ref_pos == 0, F.raise_error(F.lit(f"roster header lacks {REF_HEADER}")))
        .when(inn_pos == 0, F.raise_error(F.lit(f"roster header lacks {INN_HEADER}")))
        .when(
            F.size("f") != F.size(fields),
            F.raise_error(F.concat(F.lit("ragged roster line "), F.col("line_no").cast("string"))),
        )
        .otherwise(F.col("f"))
        .alias("f"),
    )
    return checked.select(
        "line_no",
        F.element_at("f", ref_pos.cast("int")).alias("ref"),
        F.element_at("f", inn_pos.cast("int")).alias("inn"),
    )


def roster_by_position(lines: DataFrame) -> DataFrame:
    """Parse raw roster lines taking ref from the 2nd and INN from the 6th field.

    The first line is skipped whatever it holds; blank lines give no row.
    Columns: line_no, ref, inn."""
    first = lines.agg(F.min("line_no")).scalar()
    body = lines.where((F.col("line_no") != first) & ~is_blank("line"))
    parsed = body.select("line_no", split_csv_line(F.col("line")).alias("f"))
    return parsed.select(
        "line_no",
        F.try_element_at("f", F.lit(2)).alias("ref"),
        F.try_element_at("f", F.lit(6)).alias("inn"),
    )


def drop_blank_inn(roster: DataFrame) -> DataFrame:
    """Keep entries whose INN has a character other than white space."""
    return roster.where(~is_blank("inn"))


def drop_empty_inn(roster: DataFrame) -> DataFrame:
    """Keep entries whose INN is not empty (white space counts as a value)."""
    return roster.where(F.col("inn").isNotNull() & (F.col("inn") != ""))


def roster_inn(roster: DataFrame) -> Column:
    """Roster INN as an integer after trimming white space; the job fails if any row of
    ``roster`` has another value."""
    parsed = signed_integer(trim_spaces("inn"))
    bad = roster.where(parsed.isNull()).agg(F.count(F.lit(1))).scalar()
    return guarded(parsed, bad, "roster INN is not an integer")


def canonical_refs(roster: DataFrame) -> DataFrame:
    """Rewrite every ref as plain integer text when *all* refs (blank-INN rows included)
    are 64-bit integers; otherwise leave every ref unchanged."""
    all_integer = roster.agg(
        F.coalesce(F.bool_and(signed_integer("ref").isNotNull()), F.lit(True))
    ).scalar()
    return roster.withColumn(
        "ref",
        F.when(all_integer, signed_integer("ref").cast("string")).otherwise(F.col("ref")),
    )


def last_entry_per_inn(roster: DataFrame) -> DataFrame:
    """One row per integer INN: the ref and line_no of its entry latest in the file.

    Expects an integer ``inn`` column.  Columns: inn, ref, line_no."""
    latest = roster.groupBy("inn").agg(F.max(F.struct("line_no", "ref")).alias("e"))
    return latest.select("inn", F.col("e.ref").alias("ref"), F.col("e.line_no").alias("line_no"))


def roster_violations(roster: DataFrame) -> DataFrame:
    """Rows that break the strict load rules, one per row and rule.

    ``inn_invalid``: trimmed INN empty or not a signed 64-bit integer;
    ``inn_repeated``: a valid INN whose integer value occurs on several rows;
    ``ref_invalid``: ref empty or longer than 255 characters.
    Columns: line_no, reason, ref, inn."""
    keyed = roster.select(
        "line_no", "ref", "inn", signed_integer(trim_spaces("inn")).alias("inn_value")
    )
    invalid = keyed.where(F.col("inn_value").isNull()).select(
        "line_no", F.lit("inn_invalid").alias("reason"), "ref", "inn"
    )
    counts = keyed.where(F.col("inn_value").isNotNull()).groupBy("inn_value").count()
    repeated = (
        keyed.join(counts.where(F.col("count") > 1), "inn_value", "left_semi")
        .select("line_no", F.lit("inn_repeated").alias("reason"), "ref", "inn")
    )
    bad_ref = keyed.where(
        F.col("ref").isNull() | (F.length("ref") == 0) | (F.length("ref") > MAX_REF_LENGTH)
    ).select("line_no", F.lit("ref_invalid").alias("reason"), "ref", "inn")
    return invalid.unionByName(repeated).unionByName(bad_ref)


def strictly_loaded(roster: DataFrame) -> DataFrame:
    """The roster as a strict keyed load: (ref, inn bigint), failing the job before any
    output when ``roster_violations`` finds a row."""
    broken = roster_violations(roster).agg(F.count(F.lit(1))).scalar()
    return roster.select(
        "ref",
        guarded(signed_integer(trim_spaces("inn")), broken, "roster violates its load rules").alias("inn"),
    )


def leniently_loaded(roster: DataFrame) -> DataFrame:
    """The roster without entries whose INN is blank: (ref, inn bigint).  The job fails before any
    output when another INN is no integer or its ref is longer than 255 characters; INNs may repeat."""
    kept = drop_blank_inn(roster)
    inn = signed_integer(trim_spaces("inn"))
    broken = kept.where(inn.isNull() | (F.length("ref") > MAX_REF_LENGTH)).agg(F.count(F.lit(1))).scalar()
    return kept.select("ref", guarded(inn, broken, "roster violates its load rules").alias("inn"))


def keyed_roster(roster: DataFrame) -> DataFrame:
    """Roster as the keyed report uses it: blank INNs dropped, INNs as integers (else
    fail), refs canonical when all are integers, latest entry per INN.
    Columns: inn, ref, line_no."""
    canon = canonical_refs(roster.select("line_no", "ref", "inn"))
    kept = drop_blank_inn(canon)
    kept = kept.select("line_no", "ref", roster_inn(kept).alias("inn"))
    return last_entry_per_inn(kept)


def dense_roster(roster: DataFrame) -> DataFrame:
    """Roster as the dense report uses it: empty INNs dropped, INNs as integers (else
    fail).  Columns: ref, inn."""
    kept = drop_empty_inn(roster)
    return kept.select("ref", roster_inn(kept).alias("inn"))


def hash_conflicts(roster: DataFrame) -> DataFrame:
    """INNs carrying several refs and refs carrying several INNs.

    Columns: kind ('inn' or 'ref'), value, distinct_count, rows."""
    keyed = drop_blank_inn(roster).select(
        "ref", signed_integer(trim_spaces("inn")).alias("inn_value")
    )
    by_inn = keyed.where(F.col("inn_value").isNotNull()).groupBy("inn_value").agg(
        F.count_distinct("ref").alias("distinct_count"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("distinct_count") > 1).select(
        F.lit("inn").alias("kind"), F.col("inn_value").cast("string").alias("value"),
        "distinct_count", "rows",
    )
    by_ref = keyed.groupBy("ref").agg(
        F.count_distinct("inn_value").alias("distinct_count"), F.count(F.lit(1)).alias("rows")
    ).where(F.col("distinct_count") > 1).select(
        F.lit("ref").alias("kind"), F.col("ref").alias("value"), "distinct_count", "rows"
    )
    return by_inn.unionByName(by_ref)


def company_inns(companies: DataFrame) -> DataFrame:
    """Companies with an all-digit INN, as integers.  Columns: id, name, inn."""
    return companies.select("id", "name", digits_integer("inn").alias("inn")).where(F.col("inn").isNotNull())


def integer_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with a non-blank INN that reads as an integer.
    Columns: line_no, ref, name, inn (bigint)."""
    cols = [c for c in ("line_no", "ref", "name") if c in roster.columns]
    return drop_blank_inn(roster).select(*cols, signed_integer(trim_spaces("inn")).alias("inn")) \
        .where(F.col("inn").isNotNull())


def roster_coverage(roster: DataFrame, companies: DataFrame) -> DataFrame:
    """How much of the roster matches platform companies by INN (one row).
    Columns: roster_rows, blank_inn_rows, matched_rows, unmatched_rows, matched_companies."""
    platform = company_inns(companies)
    listed = integer_roster(roster)
    matched_rows = listed.join(platform.select("inn"), "inn", "left_semi").agg(F.count(F.lit(1))).scalar()
    matched_companies = platform.join(listed.select("inn"), "inn", "left_semi") \
        .agg(F.count_distinct("id")).scalar()
    totals = roster.agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.sum(is_blank("inn").cast("long")).alias("blank_inn_rows"),
    )
    return totals.select(
        "roster_rows",
        F.coalesce(F.col("blank_inn_rows"), F.lit(0)).alias("blank_inn_rows"),
        matched_rows.alias("matched_rows"),
        (F.col("roster_rows") - F.coalesce(F.col("blank_inn_rows"), F.lit(0)) - matched_rows)
        .alias("unmatched_rows"),
        matched_companies.alias("matched_companies"),
    )


def normalised_name(col: Column | str) -> Column:
    """Name for comparison: Unicode NFKC and case folding, trimmed, inner white space
    collapsed to one space, guillemets turned into straight quotes."""
    folded = fold_case_nfkc(F.col(col) if isinstance(col, str) else col)
    spaced = F.regexp_replace(trim_spaces(folded), r"\s+", " ")
    return F.regexp_replace(spaced, "[«»]", '"')


def roster_name_mismatch(roster: DataFrame, companies: DataFrame) -> DataFrame:
    """Roster entries whose typed name differs from the platform name for the same INN
    beyond case, spacing and quote style, or where either name is empty or NULL.
    Columns: line_no, company_id, roster_name, company_name."""
    listed = roster.select("line_no", F.col("name").alias("roster_name"), digits_integer_col("inn"))
    listed = listed.where(F.col("inn").isNotNull())
    platform = company_inns(companies).select(
        F.col("id").alias("company_id"), F.col("name").alias("company_name"), "inn"
    )
    pairs = listed.join(platform, "inn")
    a, b = normalised_name("roster_name"), normalised_name("company_name")
    empty = (
        F.col("roster_name").isNull() | (F.col("roster_name") == "")
        | F.col("company_name").isNull() | (F.col("company_name") == "")
    )
    return pairs.where(empty | (a != b)).select("line_no", "company_id", "roster_name", "company_name")


def digits_integer_col(col: str) -> Column:
    return digits_integer(col).alias(col)


def silent_roster_companies(roster: DataFrame, companies: DataFrame, active_company_ids: DataFrame) -> DataFrame:
    """Roster rows matching a platform company by INN where no company with that INN has
    a form row in the window (``active_company_ids``: companyId of form rows in it).
    Columns: line_no, ref, inn."""
    platform = company_inns(companies)
    active = platform.join(
        active_company_ids, platform["id"] == active_company_ids["companyId"], "left_semi"
    ).select("inn")
    listed = integer_roster(roster)
    return listed.join(platform.select("inn"), "inn", "left_semi") \
        .join(active, "inn", "left_anti").select("line_no", "ref", "inn")
