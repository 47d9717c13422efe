"""Text jobs: tokenising, segmentation, tagging, stop filters and token files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medmatch.operators import text
from medmatch.plans import inputs
from medmatch.plans.exports import PARSED_EXPORTS_SQL
from medmatch.session import new_run_dir
from medmatch.sources.tables import write_lines, write_table

# Filter of the segmentation-to-file job: tags dropped, untagged words dropped,
# and its own two stop words.
FILE_JOB_STOP_TAGS = ("w", "ns", "r", "u", "e")
FILE_JOB_STOP_WORDS = ("r", "n")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased letter-and-digit runs of every raw text."""
    return text.tokenize_corpus(inputs.corpus_texts(spark, data_dir))


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.stopwords(spark, data_dir)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.lexicon(spark, data_dir)


def read_token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.token_corpus(spark, data_dir)


def segment_with_lexicon(spark: SparkSession, data_dir: str, method: str = "auto") -> DataFrame:
    """``(text_id, pos, term)`` for every raw text by greedy longest match."""
    return text.segment_with_lexicon(
        inputs.corpus_texts(spark, data_dir), inputs.lexicon(spark, data_dir), method=method
    )


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = inputs.lexicon(spark, data_dir)
    return text.tag_tokens(text.segment_with_lexicon(inputs.corpus_texts(spark, data_dir), lexicon), lexicon)


def drop_stop_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.drop_stop_tags(tag_tokens(spark, data_dir))


def drop_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.drop_stopwords(tag_tokens(spark, data_dir), inputs.stopwords(spark, data_dir))


def drop_stop_patterns(spark: SparkSession, data_dir: str, pattern: str = text.DEFAULT_STOP_PATTERN) -> DataFrame:
    return text.drop_stop_patterns(tag_tokens(spark, data_dir), pattern)


def order_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered word tokens of every valid order row."""
    return inputs.order_token_lists(spark, data_dir)


def profile_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered word tokens of every active expert profile row."""
    return inputs.profile_token_lists(spark, data_dir)


def write_token_corpus(
    spark: SparkSession, data_dir: str, sep: str = "\t", out_dir: str | None = None
) -> DataFrame:
    """Write each raw text's filtered tokens as one line; return ``(text_id, line)``."""
    out_dir = out_dir or new_run_dir(spark, "token-corpus")
    lines = text.token_lines(inputs.corpus_token_lists(spark, data_dir), "text_id", sep)
    lines = write_table(lines, os.path.join(out_dir, "rows"))
    write_lines(lines, os.path.join(out_dir, "lines"))
    return lines


def segment_corpus_lines(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The file job's filter: known words only, five stop tags and two stop words."""
    stops = texts.sparkSession.createDataFrame([(w,) for w in FILE_JOB_STOP_WORDS], "word string")
    lists = text.filtered_token_lists(
        texts, lexicon, stops, ["text_id"], stop_tags=FILE_JOB_STOP_TAGS, keep_untagged=False
    )
    return text.token_lines(lists, "text_id", "\t")


def segment_corpus_to_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole segmentation job: raw corpus in, tab-separated token lines written out."""
    out_dir = out_dir or new_run_dir(spark, "segment-corpus")
    lines = segment_corpus_lines(inputs.corpus_texts(spark, data_dir), inputs.lexicon(spark, data_dir))
    lines = write_table(lines, os.path.join(out_dir, "rows"))
    write_lines(lines, os.path.join(out_dir, "lines"))
    return lines


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the vocabulary of the orders and of the raw corpus."""
    def estimate(lists: DataFrame, name: str) -> DataFrame:
        return lists.select(F.explode("tokens").alias("term")).agg(
            F.lit(name).alias("corpus"), F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms")
        )

    orders = estimate(inputs.order_token_lists(spark, data_dir), "orders")
    texts = estimate(inputs.corpus_token_lists(spark, data_dir), "texts")
    return orders.unionByName(texts)


# --- Reference SQL ---------------------------------------------------------------------------
# DuckDB statements that state what the text jobs return.  Segmentation is
# restated independently: for every character position the longest lexicon
# term starting there is found by a join, and a recursive walk follows the
# chosen lengths from the start of each white-space-free piece.

# Unicode White_Space characters as an RE2 class.
WHITESPACE_RE2 = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

RESOLVED_LEXICON_SQL = """
lexicon AS (
  SELECT term, tag, freq FROM (
    SELECT term, lower(tag) AS tag, freq,
           row_number() OVER (PARTITION BY term ORDER BY freq DESC NULLS LAST, lower(tag) ASC NULLS LAST) AS rn
    FROM seg_lexicon WHERE term IS NOT NULL
  ) WHERE rn = 1
),
stopwords AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)"""

# Needs a relation docs(doc BIGINT, text VARCHAR); yields seg_tokens(doc, pos,
# term), tagged(doc, pos, term, tag) and token_lists(doc, tokens) with tags w,
# r and c and the stop list removed.
SEGMENTED_DOCS_SQL = f"""
match_terms AS (
  SELECT term, length(term) AS n FROM lexicon
  WHERE length(term) > 1 AND NOT regexp_matches(term, '{WHITESPACE_RE2}')
),
term_lengths AS (SELECT DISTINCT n FROM match_terms),
piece_lists AS (
  SELECT doc, regexp_split_to_array(coalesce(text, ''), '{WHITESPACE_RE2}+') AS pieces FROM docs
),
pieces AS (
  SELECT doc, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS p FROM piece_lists
),
positions AS (
  SELECT doc, p, piece, unnest(range(1, length(piece) + 1)) AS i FROM pieces WHERE length(piece) > 0
),
longest AS (
  SELECT q.doc, q.p, q.i, max(l.n) AS n
  FROM positions q CROSS JOIN term_lengths l
  JOIN match_terms t ON t.n = l.n AND t.term = substr(q.piece, q.i, l.n)
  GROUP BY q.doc, q.p, q.i
),
steps AS (
  SELECT q.doc, q.p, q.i, q.piece, coalesce(m.n, 1) AS n
  FROM positions q LEFT JOIN longest m USING (doc, p, i)
),
walk(doc, p, i, n, piece) AS (
  SELECT doc, p, i, n, piece FROM steps WHERE i = 1
  UNION ALL
  SELECT s.doc, s.p, s.i, s.n, s.piece FROM walk w JOIN steps s ON s.doc = w.doc AND s.p = w.p AND s.i = w.i + w.n
),
seg_tokens AS (
  SELECT doc, (row_number() OVER (PARTITION BY doc ORDER BY p, i) - 1)::INT AS pos, substr(piece, i, n) AS term
  FROM walk
),
tagged AS (
  SELECT s.doc, s.pos, s.term, l.tag FROM seg_tokens s LEFT JOIN lexicon l USING (term)
),
kept_tokens AS (
  SELECT * FROM tagged
  WHERE (tag IS NULL OR tag NOT IN ('w', 'r', 'c')) AND term NOT IN (SELECT word FROM stopwords)
),
token_lists AS (
  SELECT d.doc, coalesce(list(k.term ORDER BY k.pos) FILTER (WHERE k.term IS NOT NULL), []::VARCHAR[]) AS tokens
  FROM docs d LEFT JOIN kept_tokens k USING (doc) GROUP BY d.doc
)"""

CORPUS_DOCS_SQL = "docs AS (SELECT text_id AS doc, text FROM corpus_texts)"

READ_STOPWORDS_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"
READ_LEXICON_SQL = f"WITH {RESOLVED_LEXICON_SQL} SELECT term, tag, freq FROM lexicon"
TOKENIZE_CORPUS_SQL = r"""
SELECT text_id, coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), []::VARCHAR[]) AS tokens
FROM corpus_texts"""
# Single-space split with trailing empty tokens dropped.
SENTENCE_TOKENS_SQL = """
SELECT line_no, CASE WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens
FROM token_sentences"""
SEGMENT_WITH_LEXICON_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL}
SELECT doc AS text_id, pos, term FROM seg_tokens"""
TAG_TOKENS_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL}
SELECT doc AS text_id, pos, term, tag FROM tagged"""
DROP_STOP_TAGS_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL}
SELECT doc AS text_id, pos, term, tag FROM tagged WHERE tag IS NULL OR tag NOT IN ('w', 'r', 'c')"""
DROP_STOPWORDS_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL}
SELECT doc AS text_id, pos, term, tag FROM tagged WHERE term NOT IN (SELECT word FROM stopwords)"""
DROP_STOP_PATTERNS_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL}
SELECT doc AS text_id, pos, term, tag FROM tagged WHERE NOT regexp_full_match(term, '小.*?')"""
ORDER_TOKENS_SQL = f"""WITH RECURSIVE {PARSED_EXPORTS_SQL}, {RESOLVED_LEXICON_SQL},
docs AS (SELECT line_no AS doc, concat_ws(' ', purpose, diagnosis, direction) AS text FROM valid_orders),
{SEGMENTED_DOCS_SQL}
SELECT o.line_no, o.order_id, t.tokens FROM valid_orders o JOIN token_lists t ON t.doc = o.line_no"""
PROFILE_TOKENS_SQL = f"""WITH RECURSIVE {PARSED_EXPORTS_SQL}, {RESOLVED_LEXICON_SQL},
docs AS (
  SELECT line_no AS doc, concat_ws(' ', specialty, department, std_department, bio, sub_direction, diseases) AS text
  FROM expert_profiles
),
{SEGMENTED_DOCS_SQL}
SELECT p.line_no, p.doctor_id, t.tokens FROM expert_profiles p JOIN token_lists t ON t.doc = p.line_no"""
TOKEN_CORPUS_LINES_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL}
SELECT doc AS text_id, array_to_string(tokens, chr(9)) AS line FROM token_lists"""
SEGMENTED_CORPUS_LINES_SQL = f"""WITH RECURSIVE {RESOLVED_LEXICON_SQL}, {CORPUS_DOCS_SQL}, {SEGMENTED_DOCS_SQL},
file_tokens AS (
  SELECT * FROM tagged
  WHERE tag IS NOT NULL AND tag NOT IN ('w', 'ns', 'r', 'u', 'e') AND term NOT IN ('r', 'n')
)
SELECT d.doc AS text_id,
       coalesce(string_agg(f.term, chr(9) ORDER BY f.pos) FILTER (WHERE f.term IS NOT NULL), '') AS line
FROM docs d LEFT JOIN file_tokens f USING (doc) GROUP BY d.doc"""
