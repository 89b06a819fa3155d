"""Reference SQL (DuckDB dialect) for the text jobs, over tables registered
under their own names. Tests run these and compare with the Spark jobs.

Each constant states what one job returns; the shared fragments below are the
common steps (current texts, sentences, tokens, stop list, postings).
"""

from __future__ import annotations

from verst.functions.strings import WHITESPACE_CLASS

# The white-space class is written so that Java and RE2 read it alike.
_WS = WHITESPACE_CLASS


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_CURRENT = """
cur AS (
    SELECT book_id, body FROM books
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY loaded_at DESC) = 1
)"""

_SENTENCES = _CURRENT + f""",
parts AS (
    SELECT book_id, regexp_split_to_array(body, '[.?!]') AS a FROM cur WHERE body IS NOT NULL
),
pieces AS (
    SELECT book_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS sent_pos, unnest(a) AS piece
    FROM parts
),
sentences AS (
    SELECT book_id, sent_pos, s AS sentence
    FROM (SELECT book_id, sent_pos, {_strip('piece')} AS s FROM pieces)
    WHERE s <> ''
)"""

_TOKENS = _SENTENCES + """,
tok_lists AS (
    SELECT book_id, sent_pos,
           list_transform(regexp_extract_all(sentence, '[а-яА-ЯёЁa-zA-Z]+'), lambda t: lower(t)) AS l
    FROM sentences
)"""

_STOP = f"""
stop AS (
    SELECT DISTINCT s AS word FROM (SELECT {_strip('word')} AS s FROM stop_words) WHERE s <> ''
)"""

_CLEAN = _TOKENS + "," + _STOP + """,
tok AS (
    SELECT book_id, sent_pos, unnest(l) AS word, generate_subscripts(l, 1) AS p
    FROM tok_lists WHERE len(l) > 0
),
clean_tok AS (SELECT * FROM tok WHERE word NOT IN (SELECT word FROM stop)),
clean_lists AS (
    SELECT t.book_id, t.sent_pos, coalesce(c.tokens, CAST([] AS VARCHAR[])) AS tokens
    FROM tok_lists t
    LEFT JOIN (
        SELECT book_id, sent_pos, list(word ORDER BY p) AS tokens FROM clean_tok GROUP BY book_id, sent_pos
    ) c USING (book_id, sent_pos)
)"""

_POSTINGS = _CLEAN + """,
postings AS (
    SELECT word, book_id, sent_pos, count(*) AS n FROM clean_tok GROUP BY word, book_id, sent_pos
),
n_units AS (SELECT count(*) AS n FROM (SELECT DISTINCT book_id, sent_pos FROM postings)),
idf AS (
    SELECT word, count(*) AS df, ln((SELECT n FROM n_units) / (1 + count(*))) AS idf
    FROM postings GROUP BY word
)"""

_QUERIES = """,
q AS (
    SELECT query_id, list_distinct(words) AS ws FROM word_queries
    WHERE words IS NOT NULL AND len(words) > 0 AND len(list_filter(words, lambda w: w IS NULL)) = 0
),
qw AS (SELECT query_id, unnest(ws) AS word, len(ws) AS k FROM q)"""

SPLIT_SENTENCES_SQL = "WITH" + _SENTENCES + "\nSELECT book_id, sent_pos, sentence FROM sentences"

TOKENIZE_SENTENCES_SQL = "WITH" + _TOKENS + "\nSELECT book_id, sent_pos, l AS tokens FROM tok_lists"

READ_STOP_WORDS_SQL = "WITH" + _STOP + "\nSELECT word FROM stop"

REMOVE_STOP_WORDS_SQL = "WITH" + _CLEAN + "\nSELECT book_id, sent_pos, tokens FROM clean_lists"

BUILD_SENTENCE_INDEX_SQL = "WITH" + _POSTINGS + "\nSELECT word, book_id, sent_pos, n FROM postings"

SEARCH_SENTENCE_INDEX_SQL = "WITH" + _POSTINGS + _QUERIES + """
SELECT query_id, book_id, sent_pos
FROM qw JOIN postings USING (word)
GROUP BY query_id, book_id, sent_pos, k
HAVING count(*) = k"""

INDEX_POSTING_LISTS_SQL = "WITH" + _POSTINGS + """
SELECT word, count(*) AS df,
       list({'book_id': book_id, 'sent_pos': sent_pos} ORDER BY book_id, sent_pos) AS sentences
FROM postings GROUP BY word"""

VOCABULARY_SIZE_SQL = "WITH" + _POSTINGS + "\nSELECT count(DISTINCT word) AS n_words FROM postings"

WORD_IDF_SQL = "WITH" + _POSTINGS + "\nSELECT word, df, idf FROM idf"

LOWEST_IDF_WORDS_SQL = "WITH" + _POSTINGS + """
SELECT CAST(row_number() OVER (ORDER BY idf, word) AS INTEGER) AS rank, word, idf
FROM idf ORDER BY idf, word LIMIT 5"""

SENTENCE_TFIDF_WEIGHTS_SQL = "WITH" + _POSTINGS + """
SELECT p.book_id, p.sent_pos, p.word,
       p.n / sum(p.n) OVER (PARTITION BY p.book_id, p.sent_pos) AS tf,
       i.idf,
       p.n / sum(p.n) OVER (PARTITION BY p.book_id, p.sent_pos) * i.idf AS tfidf
FROM postings p JOIN idf i USING (word)"""

NUMBER_CLEAN_SENTENCES_SQL = "WITH" + _CLEAN + """
SELECT row_number() OVER (ORDER BY book_id, sent_pos) - 1 AS sent_id, book_id, sent_pos, tokens
FROM clean_lists WHERE len(tokens) > 0"""

SENTENCE_COUNTS_SQL = "WITH" + _CLEAN + """
SELECT c.book_id,
       coalesce(count(l.sent_pos), 0) AS n_sentences,
       coalesce(count(l.sent_pos) FILTER (WHERE len(l.tokens) > 0), 0) AS n_clean
FROM cur c LEFT JOIN clean_lists l USING (book_id)
GROUP BY c.book_id"""

LONGEST_SENTENCE_SQL = "WITH" + _CLEAN + """
SELECT book_id, sent_pos, CAST(len(tokens) AS BIGINT) AS n_tokens, array_to_string(tokens, ' ') AS text
FROM clean_lists WHERE len(tokens) > 0
ORDER BY len(tokens) DESC, book_id, sent_pos LIMIT 1"""

_BOOK_POSTINGS = _CLEAN + """,
bpostings AS (SELECT word, book_id, count(*) AS n FROM clean_tok GROUP BY word, book_id),
n_books AS (SELECT count(DISTINCT book_id) AS n FROM bpostings),
bidf AS (
    SELECT word, ln((SELECT n FROM n_books) / (1 + count(*))) AS idf FROM bpostings GROUP BY word
)"""

SEARCH_BOOKS_ALL_WORDS_SQL = "WITH" + _BOOK_POSTINGS + _QUERIES + """
SELECT query_id, book_id
FROM qw JOIN bpostings USING (word)
GROUP BY query_id, book_id, k
HAVING count(*) = k"""

BOOK_TFIDF_WEIGHTS_SQL = "WITH" + _BOOK_POSTINGS + """
SELECT p.book_id, p.word,
       p.n / sum(p.n) OVER (PARTITION BY p.book_id) AS tf,
       i.idf,
       p.n / sum(p.n) OVER (PARTITION BY p.book_id) * i.idf AS tfidf
FROM bpostings p JOIN bidf i USING (word)"""

LEARN_ABBREVIATIONS_SQL = "WITH" + _CURRENT + r""",
dotted AS (SELECT lower(unnest(regexp_extract_all(body, '\p{L}[\p{L}\p{M}.]*'))) AS t FROM cur),
words AS (SELECT t, regexp_replace(t, '\.+$', '') AS word FROM dotted),
counts AS (
    SELECT word, count(*) AS n, count(*) FILTER (WHERE length(t) = length(word) + 1) AS n_dot FROM words GROUP BY word
),
share AS (SELECT sum(n_dot) / sum(n) AS p FROM counts),
parts AS (
    SELECT *, n - n_dot AS k, length(word) - length(replace(word, '.', '')) AS s, length(replace(word, '.', '')) AS m
    FROM counts, share WHERE n_dot > 0
),
scored AS (
    SELECT word, n, n_dot,
           2 * (n_dot * ln(0.99 / p) + CASE WHEN k > 0 THEN k * ln(0.01 / (1 - p)) ELSE 0 END) * (s + 1)
           / (exp(m) * pow(CAST(m AS DOUBLE), k)) AS score
    FROM parts
)
SELECT word, CAST(n AS BIGINT) AS n, CAST(n_dot AS BIGINT) AS n_dot, score FROM scored WHERE score >= 0.3"""

FIND_SIMILAR_BOOKS_SQL = "WITH" + _BOOK_POSTINGS + """,
bw AS (
    SELECT p.book_id, p.word, p.n / sum(p.n) OVER (PARTITION BY p.book_id) * i.idf AS w
    FROM bpostings p JOIN bidf i USING (word)
),
lengths AS (SELECT book_id, sqrt(sum(w * w)) AS length FROM bw GROUP BY book_id),
pairs AS (
    SELECT a.book_id, b.book_id AS similar_id, sum(a.w * b.w) AS dot
    FROM bw a JOIN bw b ON a.word = b.word AND a.book_id <> b.book_id
    WHERE a.w <> 0
    GROUP BY a.book_id, b.book_id
),
scored AS (
    SELECT p.book_id, p.similar_id, p.dot / (x.length * y.length) AS similarity
    FROM pairs p JOIN lengths x ON x.book_id = p.book_id JOIN lengths y ON y.book_id = p.similar_id
)
SELECT book_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(similarity, 9) DESC, similar_id) AS rank FROM scored
) WHERE rank <= 5"""

RANKED_SENTENCE_SEARCH_SQL = "WITH" + _POSTINGS + _QUERIES + """,
w AS (
    SELECT p.book_id, p.sent_pos, p.word,
           p.n / sum(p.n) OVER (PARTITION BY p.book_id, p.sent_pos) * i.idf AS tfidf
    FROM postings p JOIN idf i USING (word)
),
hits AS (
    SELECT query_id, book_id, sent_pos, sum(tfidf) AS score
    FROM qw JOIN w USING (word)
    GROUP BY query_id, book_id, sent_pos, k
    HAVING count(*) = k
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, book_id, sent_pos, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, book_id, sent_pos) AS rank FROM hits
) WHERE rank <= 10"""

# Each job name with the SQL that states its result.
TEXT_SQL = {
    "split_sentences": SPLIT_SENTENCES_SQL,
    "tokenize_sentences": TOKENIZE_SENTENCES_SQL,
    "read_stop_words": READ_STOP_WORDS_SQL,
    "remove_stop_words": REMOVE_STOP_WORDS_SQL,
    "build_sentence_index": BUILD_SENTENCE_INDEX_SQL,
    "search_sentence_index": SEARCH_SENTENCE_INDEX_SQL,
    "index_posting_lists": INDEX_POSTING_LISTS_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "word_idf": WORD_IDF_SQL,
    "lowest_idf_words": LOWEST_IDF_WORDS_SQL,
    "sentence_tfidf_weights": SENTENCE_TFIDF_WEIGHTS_SQL,
    "number_clean_sentences": NUMBER_CLEAN_SENTENCES_SQL,
    "sentence_counts": SENTENCE_COUNTS_SQL,
    "longest_sentence": LONGEST_SENTENCE_SQL,
    "search_books_all_words": SEARCH_BOOKS_ALL_WORDS_SQL,
    "book_tfidf_weights": BOOK_TFIDF_WEIGHTS_SQL,
    "ranked_sentence_search": RANKED_SENTENCE_SEARCH_SQL,
    "find_similar_books": FIND_SIMILAR_BOOKS_SQL,
    "learn_abbreviations": LEARN_ABBREVIATIONS_SQL,
}
