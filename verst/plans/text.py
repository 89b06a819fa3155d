"""Text jobs over ``books`` and ``stop_words``: sentences, tokens, the saved
inverted index, conjunctive search and tf-idf.

Each job takes ``(spark, root)``, ``root`` being the folder with the input
tables, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verst.operators import abbreviations, search, similar, spelling, text
from verst.sources.index_store import save_index
from verst.sources.tables import read_table
from verst.storage import input_digest, job_path, materialize, read_saved, write_version

BOOK = ("book_id",)


def current_books(spark: SparkSession, root: str) -> DataFrame:
    """The latest load of every book (``book_id``, ``loaded_at``, ``body``)."""
    books = read_table(spark, root, "books", "book_id", "loaded_at", "body")
    return text.latest_versions(books, "book_id", "loaded_at", ["body"])


def read_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Stop entries stripped of white space, without empties or repeats."""
    return text.clean_word_list(read_table(spark, root, "stop_words", "word"))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Current book texts cut at every full stop, question and exclamation mark."""
    return text.split_sentences(current_books(spark, root))


def segment_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based sentences that keep punctuation and respect abbreviations."""
    return text.segment_sentences(current_books(spark, root))


def learn_abbreviations(spark: SparkSession, root: str) -> DataFrame:
    """Words that the books use as abbreviations, after which a full stop ends no sentence."""
    return abbreviations.learn_abbreviations(current_books(spark, root))


def spread_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences spread over the configured shuffle partitions by their key.

    Token lists are built with per-token lambdas, the costliest step of the
    text jobs; spreading by (book_id, sent_pos) keeps every core busy however
    few books there are, and splits one very long book over many tasks.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return split_sentences(spark, root).repartition(n, "book_id", "sent_pos")


def tokenize_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence as its ordered list of lower-cased words."""
    return text.tokenize(spread_sentences(spark, root))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Token lists with stop entries removed, order and repeats kept."""
    return text.remove_stopwords(tokenize_sentences(spark, root), read_stop_words(spark, root))


def computed_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings straight from the books, before they are saved."""
    return search.postings_from_text(current_books(spark, root), read_stop_words(spark, root))


def sentence_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings from the saved index, which is built first when there is none
    for the present files of ``books`` and ``stop_words``."""
    saved = read_saved(spark, index_path(spark, root))
    return build_sentence_index(spark, root) if saved is None else saved


def index_path(spark: SparkSession, root: str) -> str:
    """Where the index of the present input files is kept."""
    return f"{job_path(spark, root, 'sentence_index')}/{input_digest(spark, root, 'books', 'stop_words')}"


def build_sentence_index(spark: SparkSession, root: str) -> DataFrame:
    """Build the word-to-sentence index, write it (replacing any earlier
    one) ordered by word, and return the saved table."""
    return spark.read.parquet(save_index(computed_postings(spark, root), index_path(spark, root)))


def search_sentence_index(spark: SparkSession, root: str) -> DataFrame:
    """Answer every word query from the saved index in one job."""
    queries = read_table(spark, root, "word_queries", "query_id", "words")
    return search.search_all(sentence_postings(spark, root), queries)


def index_posting_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each indexed word with its ascending list of sentences."""
    return search.posting_lists(computed_postings(spark, root))


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return search.vocabulary_size(computed_postings(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return search.approx_vocabulary_size(computed_postings(spark, root))


def word_idf(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and idf per word, sentences being the documents."""
    return search.inverse_document_frequency(sentence_postings(spark, root))


def lowest_idf_words(spark: SparkSession, root: str) -> DataFrame:
    return search.lowest_idf(word_idf(spark, root), 5)


def sentence_tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return search.tfidf(sentence_postings(spark, root))


def number_clean_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences with tokens left, numbered densely across the corpus."""
    return text.number_sentences(remove_stop_words(spark, root))


def sentence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of every book before and after cleaning."""
    books = read_table(spark, root, "books", "book_id").distinct()
    return text.sentence_counts(books, remove_stop_words(spark, root))


def longest_sentence(spark: SparkSession, root: str) -> DataFrame:
    return text.longest_sentence(remove_stop_words(spark, root))


def book_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings per whole book, rolled up from the saved sentence index and
    saved beside it, so later steps and jobs read them instead of recomputing."""
    path = f"{index_path(spark, root)}/books"
    saved = read_saved(spark, path)
    if saved is None:
        rolled = search.coarsen_postings(sentence_postings(spark, root), BOOK)
        saved = spark.read.parquet(write_version(rolled, path))
    return saved


def search_books_all_words(spark: SparkSession, root: str) -> DataFrame:
    """Whole books that contain every word of each query, in any sentences."""
    queries = read_table(spark, root, "word_queries", "query_id", "words")
    return search.search_all(book_postings(spark, root), queries, unit=BOOK)


def book_tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """tf-idf with whole books as the documents."""
    return search.tfidf(book_postings(spark, root), unit=BOOK)


def correct_word_queries(spark: SparkSession, root: str) -> DataFrame:
    """Word queries with misspelt words replaced by the nearest indexed word."""
    queries = read_table(spark, root, "word_queries", "query_id", "words")
    return spelling.correct_queries(queries, word_idf(spark, root).select("word", "df"), read_stop_words(spark, root))


def find_similar_books(spark: SparkSession, root: str) -> DataFrame:
    """The five other books whose weighted vocabulary is most like each book's."""
    return similar.most_similar(book_tfidf_weights(spark, root), "book_id", 5)


def term_weight_lookup(
    spark: SparkSession, root: str, requests: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Sentence tf-idf weights for ``requests`` (``book_id``, ``sent_pos``,
    ``word``); a null word asks for all words of the sentence. ``index`` is
    a sentence index to weigh from, by default the saved one. Only sentences
    asked for are weighed."""
    postings = index if index is not None else sentence_postings(spark, root)
    requests = materialize(requests)  # used to choose sentences, words and whole sentences
    weights = materialize(search.tfidf(postings, wanted=requests))
    return search.term_weights(weights, requests)


def ranked_sentence_search(spark: SparkSession, root: str) -> DataFrame:
    """For every word query, the ten best matching sentences by the summed
    tf-idf weight of its words, with rank and score."""
    queries = read_table(spark, root, "word_queries", "query_id", "words")
    return search.ranked_search(sentence_postings(spark, root), queries, k=10)
