"""Question-log jobs: linking each logged question to players, teams, venues and matchups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import analytics as an
from creaseline.operators import linking as ln
from creaseline.operators import misspelling as ms
from creaseline.plans.analytics_jobs import GoldViews


class QuestionContext:
    """Gold-derived vocabularies and the question log of one league folder, or other ``questions``."""

    def __init__(self, spark: SparkSession, root: str, materialize: bool = False, questions: DataFrame | None = None):
        self._questions = questions
        self.g = GoldViews(spark, root, materialize)
        self.t = self.g.t
        self._dictionary: DataFrame | None = None

    @property
    def questions(self) -> DataFrame:
        return self.t.questions if self._questions is None else self._questions

    @property
    def dictionary(self) -> DataFrame:
        """Every known name by kind, built once per context."""
        if self._dictionary is None:
            d = an.entity_dictionary(self.g.matchups, self.g.venues_merged, self.g.teams_merged)
            self._dictionary = d.checkpoint() if self.g.materialize else d
        return self._dictionary

    @property
    def players(self) -> DataFrame:
        """Batters of player_form and bowlers of player_matchups."""
        m = self.g.matchups
        return m.select(F.lit("batter").alias("kind"), F.col("batter").alias("name")).unionByName(
            m.select(F.lit("bowler").alias("kind"), F.col("bowler").alias("name"))
        ).distinct()


def entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary name mentioned as a whole-word phrase in each logged question."""
    c = QuestionContext(spark, root)
    return ln.entity_mentions(c.questions, c.dictionary)


def misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """The names that each question most likely meant where it spells none of their kind correctly."""
    c = QuestionContext(spark, root, materialize=True)
    return ms.misspelt_names(c.questions, c.dictionary)


def link_players(spark: SparkSession, root: str) -> DataFrame:
    """At most one batter and one bowler per logged question."""
    c = QuestionContext(spark, root)
    return ln.link_players(c.questions, c.players)


def link_teams(spark: SparkSession, root: str) -> DataFrame:
    """One team per logged question from name mentions and short codes."""
    c = QuestionContext(spark, root)
    return ln.link_teams(c.questions, c.g.teams_merged, c.t.teams)


def link_venues(spark: SparkSession, root: str) -> DataFrame:
    """One venue per logged question from mentions, substrings or a distinctive word."""
    c = QuestionContext(spark, root)
    return ln.link_venues(c.questions, c.g.venues_merged, c.t.aliases)


def link_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Batter and bowler of head-to-head questions with the pair's record."""
    c = QuestionContext(spark, root)
    return ln.link_matchups(c.questions, c.players, c.g.matchups)


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """The five chase features written in each question, and those missing."""
    return ln.extract_fields(QuestionContext(spark, root).questions)


def search_terms(c: QuestionContext) -> DataFrame:
    """Search terms people type, drawn from the data: surnames, short codes, cities and single venue words."""
    d = c.dictionary
    last = F.element_at(F.split(F.trim("name"), r"\s+"), -1)
    first = F.element_at(F.split(F.trim("name"), r"\s+"), 1)
    parts = [
        d.filter(F.col("kind").isin("batter", "bowler")).select("kind", F.lower(last).alias("term")),
        d.filter(F.col("kind") == "batter").select("kind", F.col("name").alias("term")),
        c.t.teams.select(F.lit("team").alias("kind"), F.col("short_code").alias("term")),
        c.t.teams.select(F.lit("team").alias("kind"), F.col("home_city").alias("term")),
        c.t.aliases.filter(F.col("kind") == "team").select("kind", F.upper("label").alias("term")),
        d.filter(F.col("kind") == "venue").select("kind", F.lower(first).alias("term")),
        c.t.aliases.filter(F.col("kind") == "venue").select("kind", F.col("label").alias("term")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.distinct()


def name_search(spark: SparkSession, root: str, terms: DataFrame | None = None) -> DataFrame:
    """Resolve search terms to known names (default terms: typical searches drawn from the data).

    The dictionary is read by every tier and by the default terms, so it is
    built once and checkpointed rather than re-derived from the feed per use.
    """
    c = QuestionContext(spark, root, materialize=True)
    return ln.name_search(terms if terms is not None else search_terms(c), c.dictionary, c.t.aliases)


def lookup_or_top(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each question's resolved team record, or the top teams by win rate when no team resolved."""
    c = QuestionContext(spark, root)
    teams = c.g.teams_merged
    linked = ln.link_teams(c.questions, teams, c.t.teams)
    return an.lookup_or_top(linked, teams, k)


class QuestionLinks:
    """Every per-question link, materialised once (checkpointed) because each later step reads them.

    ``model_path`` is a saved chase model; without one, a model is trained on
    every recorded chase when an answer needs it.
    """

    def __init__(self, spark: SparkSession, root: str, questions: DataFrame | None = None, model_path: str | None = None):
        from creaseline.operators import evidence as ev
        from creaseline.session import work_root

        work_root(spark)
        # Many separate jobs read the same Gold tables here, so each is built once and checkpointed;
        # single-query jobs stay lazy, where Spark reuses identical shuffles inside one plan.
        c = QuestionContext(spark, root, materialize=True, questions=questions)
        self.spark, self.root, self.model_path = spark, root, model_path
        self.c = c
        q = c.questions
        dictionary = c.dictionary
        players = dictionary.filter(F.col("kind").isin("batter", "bowler"))
        self.mentions = ln.entity_mentions(q, dictionary).checkpoint()
        self.players = ln.link_players(q, players).checkpoint()
        self.teams_merged = c.g.teams_merged
        self.venues_merged = c.g.venues_merged
        self.teams = ln.link_teams(q, self.teams_merged, c.t.teams).checkpoint()
        self.venues = ln.link_venues(q, self.venues_merged, c.t.aliases).checkpoint()
        self.matchups = ln.link_matchups(q, players, c.g.matchups).checkpoint()
        self.features = ln.extract_fields(q).checkpoint()
        self.tags = ev.tag_topics(q, self.players, self.teams, self.venues, self.matchups, self.mentions).checkpoint()

    def probability(self) -> Column:
        from creaseline.operators import chase as ch
        from creaseline.plans.chase_jobs import question_model

        self.model_path = self.model_path or question_model(self.spark, self.root)
        return ch.win_probability(ch.load_model(self.spark, self.model_path))

    def seasons(self) -> DataFrame:
        """Answers to the questions tagged as being about a season."""
        from creaseline.operators import seasons as se

        t = self.c.t
        asked = ln.distinct_questions(self.c.questions).join(self.tags.filter("season").select("question_id").hint("merge"), "question_id")
        return se.season_answers(asked, self.players, t.aliases, se.season_team_record(t.balls, t.matches, t.aliases), se.season_batting(t.balls, t.matches))

    def report(self, evidence: DataFrame) -> DataFrame:
        from creaseline.operators import evidence as ev

        return ev.evidence_report(self.tags, evidence, self.c.questions, self.seasons(), self.phase_bowling())

    def phase_bowling(self) -> DataFrame:
        """Answers to the questions about bowlers in one phase."""
        from creaseline.operators import phase_bowling as pb
        from creaseline.operators import seasons as se

        found = pb.phase_bowling_answers(self.c.questions, self.c.players, self.c.g.matchups, se.bowler_phase_economy(self.c.t.balls, self.c.t.matches))
        return found.filter("phase is not null").select("question_id", "answer")

    def gold(self) -> dict[str, DataFrame]:
        return {
            "player_form": self.c.g.form,
            "team_performance": self.teams_merged,
            "venue_strategy": self.venues_merged,
            "toss_analysis": self.c.g.toss,
            "phase_analysis": an.phase_rates(self.c.g.phases),
        }

    def evidence(self) -> DataFrame:
        from creaseline.operators import evidence as ev

        return ev.evidence_rows(self.tags, self.players, self.teams, self.venues, self.matchups, self.features,
                                self.gold(), self.probability(), self.mentions)


def tag_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics each logged question concerns, with context, prediction and season flags."""
    return QuestionLinks(spark, root).tags


def evidence_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows supporting each question's topics and linked entities, with scope and not-found notes."""
    return QuestionLinks(spark, root).evidence()


def evidence_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Numeric fields of the leading evidence rows per question, plus any win probability."""
    from creaseline.operators import evidence as ev

    return ev.evidence_metrics(QuestionLinks(spark, root).evidence())


def evidence_report(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic templated answer per logged question."""
    links = QuestionLinks(spark, root)
    return links.report(links.evidence().checkpoint())


def season_question_answers(spark: SparkSession, root: str, answers: str | None = None) -> DataFrame:
    """Answers to questions about one season; the worded answers are also written to ``answers``, a new folder by default."""
    from creaseline.operators import evidence as ev
    from creaseline.operators import seasons as se
    from creaseline.session import fresh_folder

    c = QuestionContext(spark, root)
    asked = ln.distinct_questions(c.questions).filter(ev.cue(F.col("text"), ev.SEASON_CUES))
    teams, batting = se.season_team_record(c.t.balls, c.t.matches, c.t.aliases), se.season_batting(c.t.balls, c.t.matches)
    path = answers or fresh_folder(spark, "season-answers")
    se.season_answers(asked, ln.link_players(c.questions, c.players), c.t.aliases, teams, batting).write.parquet(path)
    return spark.read.parquet(path).drop("answer")


def phase_bowling_answers(spark: SparkSession, root: str, questions: DataFrame | None = None, answers: str | None = None) -> DataFrame:
    """Answers to questions about bowlers in one phase of an innings; the worded answers are also written to ``answers``, a new folder by default."""
    from creaseline.operators import phase_bowling as pb
    from creaseline.operators import seasons as se
    from creaseline.session import fresh_folder

    c = QuestionContext(spark, root, materialize=True, questions=questions)
    path = answers or fresh_folder(spark, "phase-bowling-answers")
    pb.phase_bowling_answers(c.questions, c.players, c.g.matchups, se.bowler_phase_economy(c.t.balls, c.t.matches)).write.parquet(path)
    return spark.read.parquet(path).drop("answer")


def chase_decision_answers(spark: SparkSession, root: str, answers: str | None = None) -> DataFrame:
    """The record that answers each question whether to chase or bat first; the worded answers are also written to ``answers``, a new folder by default."""
    from creaseline.operators import chase_decisions as cd
    from creaseline.session import fresh_folder

    c = QuestionContext(spark, root, materialize=True)
    teams, venues = ln.link_teams(c.questions, c.g.teams_merged, c.t.teams), ln.link_venues(c.questions, c.g.venues_merged, c.t.aliases)
    path = answers or fresh_folder(spark, "chase-decision-answers")
    cd.chase_decision_answers(c.questions, teams, venues, cd.chase_records(c.t.balls, c.t.matches, c.t.aliases)).write.parquet(path)
    return spark.read.parquet(path).drop("answer")


def followup_questions(spark: SparkSession, root: str, user: str = "channel") -> DataFrame:
    """Each question's player and team, carried over from the session where it names nobody; ``user`` is the column that tells users apart."""
    from creaseline.operators.followups import resolve_followups

    c = QuestionContext(spark, root, materialize=True)
    asked = c.questions.select("question_id", F.col(user).alias("user"), "asked_at").dropDuplicates(["question_id"])
    players = ln.link_players(c.questions, c.players).select("question_id", "batter", "bowler")
    teams = ln.link_teams(c.questions, c.g.teams_merged, c.t.teams).select("question_id", "team")
    return resolve_followups(asked.join(players.hint("merge"), "question_id", "left").join(teams.hint("merge"), "question_id", "left").checkpoint())


def question_word_search(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """The Gold documents that share the most telling words with each logged question.

    ``index`` is the folder of a stored word index; without one, it is built first.
    """
    from creaseline.operators import word_search as ws
    from creaseline.plans.retrieval_jobs import gold_documents
    from creaseline.session import fresh_folder, stored

    if index is None:
        index = fresh_folder(spark, "word-index")
        ws.store_word_index(stored(gold_documents(spark, root).drop("text"), "documents"), index)
    texts = ln.distinct_questions(QuestionContext(spark, root).questions).withColumnRenamed("question_id", "id")
    return ws.search_words(spark, index, texts).withColumnRenamed("id", "question_id")


def question_win_probability(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The chase model's probability for every question that states chase figures; null when one is missing."""
    from creaseline.operators import chase as ch
    from creaseline.plans.chase_jobs import question_model

    model = ch.load_model(spark, model_path or question_model(spark, root))
    return extract_fields(spark, root).select("question_id", ch.win_probability(model).alias("win_probability"), "missing")


# Gold sources each topic may retrieve documents from.
TOPIC_SOURCES = {
    "form": "player_form",
    "team": "team_performance",
    "venue": "venue_strategy",
    "toss": "toss_analysis",
    "phase": "phase_analysis",
}


#: The least score of a hit: short questions share few words with a document that lists many figures.
QUESTION_SCORE = 0.25


def retrieve(links: QuestionLinks, k: int = 4, min_score: float = QUESTION_SCORE, index: str | None = None) -> DataFrame:
    """Embed each question, search the Gold documents of its topics' sources, keep consistent hits.

    ``index`` is the folder of a stored document index; without one, the documents are embedded first.
    """
    from creaseline.operators import retrieval as rt
    from creaseline.plans.retrieval_jobs import document_sources
    from creaseline.sources import published

    if index is None:
        docs = rt.embed(rt.document_ids(rt.gold_documents(document_sources(links.c.g))))
    else:
        docs = published.read_table(links.c.questions.sparkSession, index)
        if docs is None:
            raise ValueError(f"there is no document index in {index}")
    docs = docs.filter(F.col("source").isin(*TOPIC_SOURCES.values())).withColumn("cid", F.xxhash64("id")).checkpoint()
    topic_map = F.create_map(*[x for kv in TOPIC_SOURCES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    wanted = links.tags.select("question_id", F.explode("topics").alias("topic")).select(
        "question_id", F.element_at(topic_map, F.col("topic")).alias("source")
    ).filter(F.col("source").isNotNull()).distinct()
    # Spark can't tell how large the vectors are, so the hint keeps them from being broadcast.
    q = rt.embed(ln.distinct_questions(links.c.questions), "text", "vector").join(wanted.hint("merge"), "question_id", "inner")
    q = rt.usable_vectors(q, "question_id", "vector").select(
        F.col("question_id").alias("qid"), "_dim", "_vec", "source")
    cands = rt.usable_vectors(docs, "cid", "vector").select("cid", "_dim", "_vec", "source")
    # Search within each source: the source is part of the block key, so the filter applies before ranking.
    sources = sorted(TOPIC_SOURCES.values())
    code = F.lit(len(sources))
    for i, s in enumerate(sources):
        code = F.when(F.col("source") == s, F.lit(i)).otherwise(code)
    hits = rt.blocked_topk(q.withColumn("blk", code).select("blk", "qid", "_dim", "_vec"),
                           cands.withColumn("blk", code).select("blk", "cid", "_dim", "_vec"), k)
    ranked = rt.rank_hits(hits, k)
    meta = docs.select(F.col("cid").alias("hit_id"), "id", "source", "key")
    labelled = ranked.join(meta, "hit_id", "inner")
    resolved = (
        links.players.select("question_id", F.lit("player_form").alias("source"), F.col("batter").alias("key"))
        .unionByName(links.teams.select("question_id", F.lit("team_performance").alias("source"), F.col("team").alias("key")))
        .unionByName(links.venues.select("question_id", F.lit("venue_strategy").alias("source"), F.col("venue").alias("key")))
        .filter(F.col("key").isNotNull())
        .withColumnRenamed("question_id", "query_id")
    )
    kept = rt.filter_hits(labelled, resolved, min_score)
    return kept.select("query_id", "rank", "id", "source", "key", "score").withColumnRenamed("query_id", "question_id")


def question_retrieval(spark: SparkSession, root: str, min_score: float = QUESTION_SCORE, index: str | None = None) -> DataFrame:
    """Top document hits per logged question within its topics' sources, consistent with its resolved entities.

    Searches the index stored under ``index``, if given (see ``vector_index_refresh``).
    """
    return retrieve(QuestionLinks(spark, root), 4, min_score, index)


def question_answering(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Whole question job: links, topics, Gold evidence, retrieved documents, chase score and a templated answer.

    Documents come from the index stored under ``index``, if given.
    """
    links = QuestionLinks(spark, root)
    evidence = links.evidence().checkpoint()
    report = links.report(evidence)
    hits = retrieve(links, index=index).groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("_hits"))
    prob = evidence.filter(F.col("source") == "chase_model").select(
        "question_id", F.get_json_object("row", "$.win_probability").cast("double").alias("win_probability"))
    return (
        report.join(links.tags.select("question_id", "topics").hint("merge"), "question_id", "inner")
        .join(hits.hint("merge"), "question_id", "left").join(prob.hint("merge"), "question_id", "left")
        .select("question_id", "topics", "answer", "sources", "notes", "win_probability",
                F.coalesce(F.transform("_hits", lambda h: h["id"]), F.array().cast("array<string>")).alias("documents"))
    )
