"""Entity linking over a question log: mentions, players, teams, venues, matchups, fields and name search.

Texts are never compared with every name. Mentions are found by an equi-join
of each text's distinct tokens with each name's longest token (rarely a common
word), then verified on the padded cleaned strings. Substring tiers join on a
short character n-gram of the needle (any n-gram of a substring occurs in the
text) and verify with ``contains``. Both joins scale with the number of
matching token or n-gram pairs, not with texts times names.

The joins that take texts apart say how they are to run: Spark judges the
tokens or n-grams of a question log by the size of its compressed files, and
would otherwise take them for the smaller side and broadcast them. They are
shuffled instead, and each task holds its share of the names. What was found
for each text is joined by merging too, so that no table with a row for each
question has to fit into memory whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import clean_phrase, is_blank, label_key, padded, strip_ws, words_az
from creaseline.operators.aliases import alias_table

CHASE_FEATURES = ("runs_required", "balls_remaining", "wickets_remaining", "current_run_rate", "required_run_rate")


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per question id (repeated submissions are copies)."""
    return questions.select("question_id", "text").dropDuplicates(["question_id"])


def _longest_token(clean: Column) -> Column:
    tokens = F.split(clean, " ")
    return F.aggregate(
        tokens, F.lit(""), lambda acc, t: F.when(F.length(t) >= F.length(acc), t).otherwise(acc)
    )


def mention_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(id, kind, name) for every name mentioned as a whole-word phrase in a text.

    ``texts``: (id, text); ``names``: (kind, name). Blank texts mention nothing.
    """
    t = texts.filter(~is_blank("text")).select("id", padded(clean_phrase("text")).alias("_pt"))
    toks = t.select("id", F.explode(F.array_distinct(F.split(F.trim("_pt"), " "))).alias("_tok"))
    n = names.select("kind", "name", clean_phrase("name").alias("_cn")).filter(F.col("_cn") != "")
    n = n.select("kind", "name", padded("_cn").alias("_pn"), _longest_token(F.col("_cn")).alias("_tok"))
    candidates = toks.join(n.hint("shuffle_hash"), "_tok", "inner").drop("_tok")
    return candidates.join(t.hint("merge"), "id").filter(F.col("_pt").contains(F.col("_pn"))).select("id", "kind", "name").distinct()


def entity_mentions(questions: DataFrame, dictionary: DataFrame) -> DataFrame:
    q = distinct_questions(questions).select(F.col("question_id").alias("id"), "text")
    return mention_pairs(q, dictionary).select(F.col("id").alias("question_id"), "kind", "name")


def char_grams(col: Column, n: int) -> Column:
    """Every overlapping character n-gram of a string, in one linear pass.

    A zero-width lookahead match at each position captures the next n
    characters; indexing characters one by one would rescan the UTF-8 text
    from its start for every position.
    """
    return F.regexp_extract_all(col, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)


def substring_pairs(haystacks: DataFrame, needles: DataFrame, gram_sizes: Sequence[int] | None = None) -> DataFrame:
    """(id, needle_id) where the haystack text contains the needle text (both already normalised).

    ``haystacks``: (id, hay); ``needles``: (needle_id, needle). Candidates come
    from an equi-join on the needle's first n-gram (n = min(3, length)) against
    the haystack's n-grams at every position; each distinct (haystack, needle)
    candidate is then verified once with ``contains``. Empty needles match
    every haystack and are handled by the caller.
    """
    key = F.substring("needle", 1, 3)
    keyed = needles.filter(F.length("needle") > 0).select(
        "needle_id", "needle", key.alias("_gram"), F.length(key).alias("_n")
    )
    if gram_sizes is None:
        # The key lengths present among the needles, as a scalar subquery inside the same plan.
        sizes = keyed.agg(F.collect_set("_n").alias("s")).scalar()
    else:
        sizes = F.array(*[F.lit(n) for n in gram_sizes])
    sized = haystacks.select("id", "hay", F.explode(sizes).alias("_n"))
    pattern = F.concat(F.lit("(?s)(?=(.{"), F.col("_n").cast("string"), F.lit("}))"))
    grams = sized.select("id", "_n", F.explode(F.array_distinct(F.regexp_extract_all("hay", pattern, 1))).alias("_gram"))
    cands = grams.join(keyed.hint("shuffle_hash"), ["_n", "_gram"], "inner").select("id", "needle_id", "needle").distinct()
    verified = cands.join(haystacks.select("id", "hay").hint("merge"), "id", "inner").filter(F.col("hay").contains(F.col("needle")))
    return verified.select("id", "needle_id")


def _sole(name_col: str) -> list[Column]:
    return [F.count_distinct(name_col).alias("_k"), F.max(name_col).alias("_one")]


def link_kind(texts: DataFrame, names: DataFrame, kind: str) -> DataFrame:
    """Per text id: the sole mentioned name of ``kind``, else (with no mention) the sole surname match.

    Surname tier: names whose lower-cased last white-space word equals a word
    (run of a-z) of the lower-cased text.
    """
    of_kind = names.filter(F.col("kind") == kind)
    mentions = mention_pairs(texts, of_kind).groupBy("id").agg(*_sole("name"))
    words = texts.filter(~is_blank("text")).select("id", F.explode(F.array_distinct(words_az("text"))).alias("_w"))
    surnames = of_kind.select("name", F.lower(F.element_at(F.split(F.trim("name"), r"\s+"), -1)).alias("_w"))
    by_surname = words.join(surnames.hint("shuffle_hash"), "_w", "inner").groupBy("id").agg(
        F.count_distinct("name").alias("_sk"), F.max("name").alias("_sone")
    )
    base = texts.select("id").distinct()
    j = base.join(mentions.hint("merge"), "id", "left").join(by_surname.hint("merge"), "id", "left")
    pick = F.when(F.col("_k") == 1, F.col("_one")).when(
        F.col("_k").isNull() & (F.col("_sk") == 1), F.col("_sone")
    )
    return j.select("id", pick.alias(kind))


def alias_hits(texts: DataFrame, aliases: Sequence[tuple[str, str]]) -> DataFrame | None:
    """Per text id the name of the first alias phrase (in list order) found in the lower-cased text."""
    if not aliases:
        return None
    pick = F.lit(None).cast("string")
    for phrase, name in reversed(list(aliases)):
        pick = F.when(F.lower(F.col("text")).contains(phrase.lower()), F.lit(name)).otherwise(pick)
    return texts.select("id", pick.alias("_alias"))


def link_players(questions: DataFrame, dictionary: DataFrame,
                 aliases: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Per question: at most one batter and one bowler; ambiguous questions get null."""
    q = distinct_questions(questions).select(F.col("question_id").alias("id"), "text")
    bat = link_kind(q, dictionary, "batter")
    bowl = link_kind(q, dictionary, "bowler")
    out = bat.join(bowl.hint("merge"), "id", "inner")
    hits = alias_hits(q, aliases)
    if hits is not None:
        out = out.join(hits.hint("merge"), "id", "left").select(
            "id", F.coalesce("_alias", "batter").alias("batter"), F.coalesce("_alias", "bowler").alias("bowler")
        )
    return out.select(F.col("id").alias("question_id"), "batter", "bowler")


def whole_word_tokens(text: Column) -> Column:
    """Distinct tokens of the lower-cased text split at non-word characters."""
    return F.array_distinct(F.filter(F.split(F.lower(text), "[^a-z0-9_]+"), lambda t: t != ""))


def link_teams(questions: DataFrame, team_names: DataFrame, team_info: DataFrame) -> DataFrame:
    """Per question: the single candidate team from mentions and whole-word short codes, else null."""
    q = distinct_questions(questions).select(F.col("question_id").alias("id"), "text")
    names = team_names.select(F.lit("team").alias("kind"), F.col("team").alias("name"))
    mentioned = mention_pairs(q, names).select("id", "name")
    codes = team_info.select(F.lower("short_code").alias("_tok"), F.col("team_name").alias("name")).join(
        names.select("name"), "name", "left_semi"
    )
    toks = q.filter(~is_blank("text")).select("id", F.explode(whole_word_tokens(F.col("text"))).alias("_tok"))
    by_code = toks.join(codes.hint("shuffle_hash"), "_tok", "inner").select("id", "name")
    cands = mentioned.unionByName(by_code).groupBy("id").agg(*_sole("name"))
    return q.select("id").join(cands.hint("merge"), "id", "left").select(
        F.col("id").alias("question_id"), F.when(F.col("_k") == 1, F.col("_one")).alias("team")
    )


def link_venues(questions: DataFrame, venue_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per question: sole mentioned venue, else sole venue contained in the text, else a distinctive word."""
    q = distinct_questions(questions).select(F.col("question_id").alias("id"), "text")
    names = venue_names.select(F.lit("venue").alias("kind"), F.col("venue").alias("name"))
    t1 = mention_pairs(q, names).groupBy("id").agg(*_sole("name"))
    hay = q.filter(~is_blank("text")).select("id", F.lower("text").alias("hay"))
    needles = names.select(F.col("name").alias("needle_id"), F.lower("name").alias("needle"))
    t2 = substring_pairs(hay, needles).groupBy("id").agg(
        F.count_distinct("needle_id").alias("_k2"), F.max("needle_id").alias("_one2")
    )
    vw = names.select("name", F.explode(F.array_distinct(F.split(F.lower(F.trim("name")), r"\s+"))).alias("_w"))
    unique_words = vw.groupBy("_w").agg(F.count_distinct("name").alias("_c"), F.max("name").alias("_v")).filter(
        (F.col("_c") == 1) & (F.length("_w") > 3)
    )
    pw = q.filter(~is_blank("text")).select("id", F.posexplode(words_az("text")).alias("_pos", "_w"))
    t3 = pw.join(unique_words.hint("shuffle_hash"), "_w", "inner").groupBy("id").agg(F.min_by("_v", "_pos").alias("_one3"))
    j = q.select("id").join(t1.hint("merge"), "id", "left").join(t2.hint("merge"), "id", "left").join(t3.hint("merge"), "id", "left")
    later = F.when(F.col("_k2") == 1, F.col("_one2")).otherwise(F.col("_one3"))
    picked = j.select(
        "id",
        F.when(F.col("_k") == 1, F.col("_one")).alias("_t1"),
        F.when(F.coalesce(F.col("_k"), F.lit(0)) != 1, later).alias("_later"),
    )
    table = alias_table(aliases, "venue")
    mapped = picked.join(table, F.lower(F.col("_later")) == F.col("_alias_label"), "left")
    return mapped.select(
        F.col("id").alias("question_id"),
        F.coalesce(F.col("_t1"), F.col("_alias_canonical"), F.col("_later")).alias("venue"),
    )


def versus_split(text: Column) -> tuple[Column, Column, Column]:
    """(is head-to-head, left part, right part) split at the first whole word against/versus/vs."""
    pattern = r"(?is)^(.*?)\b(?:against|versus|vs)\b(.*)$"
    is_h2h = text.rlike(r"(?i)\b(?:against|versus|vs)\b")
    return is_h2h, F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)


def link_matchups(questions: DataFrame, dictionary: DataFrame, matchups: DataFrame) -> DataFrame:
    """Head-to-head questions: batter from the left side, bowler from the right, and that pair's record."""
    q = distinct_questions(questions).filter(F.col("text").isNotNull())
    h2h, left, right = versus_split(F.col("text"))
    sides = q.filter(h2h).select(F.col("question_id").alias("id"), left.alias("_left"), right.alias("_right"))
    bat = link_kind(sides.select("id", F.col("_left").alias("text")), dictionary, "batter")
    bowl = link_kind(sides.select("id", F.col("_right").alias("text")), dictionary, "bowler")
    pairs = sides.select("id").join(bat.hint("merge"), "id", "left").join(bowl.hint("merge"), "id", "left")
    m = matchups.select("batter", "bowler", "balls_faced", "runs", "strike_rate", "dismissals")
    out = pairs.join(m.hint("merge"), ["batter", "bowler"], "left")
    return out.select(
        F.col("id").alias("question_id"), "batter", "bowler", "balls_faced", "runs", "strike_rate", "dismissals"
    )


def feature_pattern(name: str) -> str:
    body = name.replace("_", "[ _]+")
    return rf"(?i)(?<![A-Za-z0-9]){body}\s*[=:]\s*(-?\d+(?:\.\d+)?)"


def extract_fields(questions: DataFrame, features: Sequence[str] = CHASE_FEATURES) -> DataFrame:
    """Chase feature values written as name=value or name: value (first occurrence) and the missing names."""
    q = distinct_questions(questions).filter(F.col("text").isNotNull())
    vals = []
    for f in features:
        found = F.regexp_extract(F.col("text"), feature_pattern(f), 1)
        vals.append(F.when(found != "", found.cast("double")).alias(f))
    wide = q.select("question_id", *vals)
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in features]))
    any_found = F.lit(False)
    for f in features:
        any_found = any_found | F.col(f).isNotNull()
    return wide.filter(any_found).select("question_id", *features, missing.alias("missing"))


def name_search(terms: DataFrame, dictionary: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve (kind, term) rows: exact (case-insensitive), else unique substring, else unique bowler surname."""
    t = terms.select("kind", "term").distinct()
    canon = t
    for kind in ("team", "venue"):
        table = alias_table(aliases, kind).withColumnRenamed("_alias_canonical", f"_c_{kind}")
        canon = canon.join(
            table.withColumnRenamed("_alias_label", f"_l_{kind}"),
            (F.col("kind") == kind) & (label_key(F.col("term")) == F.col(f"_l_{kind}")), "left",
        )
    canon = canon.select("kind", "term", F.coalesce("_c_team", "_c_venue", "term").alias("_q"))
    canon = canon.withColumn("_qk", F.lower(strip_ws("_q")))
    names = dictionary.select(F.col("kind").alias("_dk"), F.col("name").alias("_dn"), F.lower(strip_ws("name")).alias("_nk"))
    exact = canon.join(names, (F.col("kind") == F.col("_dk")) & (F.col("_qk") == F.col("_nk")), "inner").groupBy(
        "kind", "term"
    ).agg(F.min("_dn").alias("_exact"))
    hay = names.select(F.concat_ws("\u0001", "_dk", "_dn").alias("id"), F.col("_nk").alias("hay"))
    needle = canon.select(F.concat_ws("\u0001", "kind", "term").alias("needle_id"), F.col("_qk").alias("needle"))
    sub = substring_pairs(hay, needle).select(
        F.split("id", "\u0001").getItem(0).alias("_hk"), F.split("id", "\u0001").getItem(1).alias("_name"),
        F.split("needle_id", "\u0001").getItem(0).alias("kind"), F.split("needle_id", "\u0001").getItem(1).alias("term"),
    ).filter(F.col("_hk") == F.col("kind"))
    sub = sub.groupBy("kind", "term").agg(F.count_distinct("_name").alias("_sk"), F.max("_name").alias("_sub"))
    per_kind = names.groupBy(F.col("_dk").alias("kind")).agg(F.count("*").alias("_all"), F.max("_dn").alias("_only"))
    empty = canon.filter(F.col("_qk") == "").join(per_kind, "kind", "inner").select(
        "kind", "term", F.when(F.col("_all") == 1, F.col("_only")).alias("_empty")
    )
    surn = names.filter(F.col("_dk") == "bowler").select(
        "_dn", F.lower(F.element_at(F.split(F.trim("_dn"), r"\s+"), -1)).alias("_last")
    )
    by_last = canon.filter(F.col("kind") == "bowler").join(surn, F.col("_qk") == F.col("_last"), "inner").groupBy(
        "kind", "term"
    ).agg(F.count_distinct("_dn").alias("_lk"), F.max("_dn").alias("_lone"))
    j = t.join(exact, ["kind", "term"], "left").join(sub, ["kind", "term"], "left").join(empty, ["kind", "term"], "left")
    j = j.join(by_last, ["kind", "term"], "left")
    name = F.coalesce(
        F.col("_exact"),
        F.when(F.col("_sk") == 1, F.col("_sub")),
        F.col("_empty"),
        F.when(F.coalesce(F.col("_sk"), F.lit(0)) != 1, F.when(F.col("_lk") == 1, F.col("_lone"))),
    )
    return j.select("kind", "term", name.alias("name"))
