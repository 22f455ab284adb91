"""Credentials in texts: candidates by form and by context, and a random forest that drops false positives.

Everything runs as DataFrame operations and Spark's own forest.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm.common import numbered
from editscope.llm.tokens import load_ranks, ranks_file

#: By form: 16 or more characters of a key alphabet with a digit and a letter among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"
#: By context: 6 or more characters assigned to a name like these, and the password of a URL.
NAME = r"(?i)(?:passw(?:or)?d|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key|credential)[\w-]{0,30}[\"']?"
ASSIGNED = NAME + r"[:=]+[\"']?([^\s\"'`,;<>]{6,})"
URL_PASSWORD = r"://[^\s:/@]{0,100}:([^\s:/@]+)@"

#: Words that announce a credential, and words that announce something that only looks like one.
SECRET_WORDS = "token|secret|passw|pwd|passphrase|api.?key|auth|bearer|credential|private|access.?key|license.?key"
HARMLESS_WORDS = (
    "commit|sha|sha1|sha256|md5|hash|checksum|digest|etag|uuid|guid|revision|build|version|example|sample|dummy|test|fake"
    "|placeholder|changeme|order|invoice|isbn|session.?id|request.?id|file|image|http|www"
)
#: Values that stand where a credential will be filled in.
PLACEHOLDER = r"(?i)example|changeme|placeholder|xxxx|\*\*\*|^your|-here|^[$%{(\[]|\(\)|^(.)\1+$"

#: The dictionary: so many of the most frequent words of four or more letters in the public
#: vocabulary, and so many of the letter pairs most frequent in them.
DICTIONARY_WORDS, COMMON_PAIRS = 4_000, 150

_FEATURES = [
    "length", "transitions", "case_changes", "common_pairs", "digits", "upper", "symbols", "is_hex", "known_prefix",
    "placeholder", "dictionary_cover", "secret_word", "harmless_word", "announced", "in_url", "quoted", "test_path",
    "path_depth",
]


def dictionary(ranks: dict[bytes, int], size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent whole words of a public vocabulary, which lists frequent ones first."""
    words = (token[1:].decode() for token in sorted(ranks, key=ranks.get) if token[:1] == b" " and token[1:].isalpha())
    return list(dict.fromkeys(word.lower() for word in words if len(word) >= 4))[:size]


@dataclass
class SecretFilter:
    """The trained forest with the dictionary that its features use."""

    words: list[str]
    forest: RandomForestClassificationModel | None = None

    def features(self, found: DataFrame) -> DataFrame:
        """Describe ``candidate``, the text ``before`` and ``after`` it, and its ``path`` as one vector."""
        pairs = Counter(word[i : i + 2] for word in self.words for i in range(len(word) - 1))
        common = "|".join(pair for pair, _ in pairs.most_common(COMMON_PAIRS)) or "(?!)"
        length = F.greatest(F.length("candidate"), F.lit(1))
        lower, before, path = F.lower("candidate"), F.lower("before"), F.lower("path")
        parts = F.regexp_extract_all("candidate", F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0))
        known = F.filter(parts, lambda part: F.lower(part).isin(self.words)) if self.words else F.array().cast("array<string>")
        columns = {
            "length": length,
            "transitions": F.regexp_count("candidate", F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")) / length,
            "case_changes": F.regexp_count("candidate", F.lit("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")) / length,
            "common_pairs": F.regexp_count(lower, F.lit(f"(?={common})"))
            / F.greatest(F.regexp_count(lower, F.lit("(?=[a-z][a-z])")), F.lit(1)),
            "digits": F.regexp_count("candidate", F.lit("[0-9]")) / length,
            "upper": F.regexp_count("candidate", F.lit("[A-Z]")) / length,
            "symbols": F.regexp_count("candidate", F.lit("[^A-Za-z0-9]")) / length,
            "is_hex": F.col("candidate").rlike("^([0-9a-f]+|[0-9A-F]+)$"),
            "known_prefix": F.col("candidate").rlike("^(AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-|AIza|glpat-|eyJ)"),
            "placeholder": F.col("candidate").rlike(PLACEHOLDER),
            "dictionary_cover": F.length(F.array_join(known, "")) / length,
            "secret_word": before.rlike(SECRET_WORDS),
            "harmless_word": before.rlike(rf"\b({HARMLESS_WORDS})\b"),
            "announced": F.col("before").rlike(NAME + r"\s*[:=]+\s*[\"']?$"),
            "in_url": F.col("before").rlike(r"://[^\s:/@]{0,100}:$"),
            "quoted": F.col("after").rlike("^[\"']"),
            "test_path": path.rlike("test|example|sample|fixture|mock|docs?/"),
            "path_depth": F.regexp_count("path", F.lit("/")),
        }
        numbers = found.withColumns({name: value.cast("double") for name, value in columns.items()})
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(numbers)


#: Names, ways to assign and other places of credentials in the made-up findings.
_NAMES = [
    "password", "passwd", "pwd", "DB_PASSWORD", "secret", "client_secret", "token", "access_token", "TOKEN", "api_key",
    "apikey", "API-Key", "secret_access_key", "credential",
]
_ASSIGN = ["=", ": ", ' = "', '="', '": "', ":", " = '", " = "]
_SECRET_PLACES = ["Authorization: Bearer ", "postgres://admin:", "https://deploy:", "private key "]
#: Places of digests, identifiers and names of files.
_HARMLESS_PLACES = [
    "commit ", "sha256: ", 'md5 checksum = "', "request id ", 'etag="', "order ", 'src="', "revision ", "uuid: ", "build ",
    "hash=", "session id: ", "", "", "",
]
_PATHS = ["", "", "", "src/app/main", "deploy/settings", "tests/fixtures/login", "docs/guide"]


def template_findings(spark: SparkSession, size: int = 6_000, words: list[str] | None = None) -> DataFrame:
    """Labelled findings for training when a team has none of its own.

    Each combines, by hashes of its number, a made-up value with a place and
    words around it.  Random values count as credentials where one is
    announced, and keys of known services anywhere; random values elsewhere,
    plain words, placeholders and whatever lies below a test path don't.
    Columns: ``candidate, before, after, path, label``.
    """
    words = dictionary(load_ranks(ranks_file())) if words is None else words

    def number(salt: str, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(below)).cast("int")

    def pick(salt: str, options: list) -> Column:
        return F.element_at(F.array(*(o if isinstance(o, Column) else F.lit(o) for o in options)), number(salt, len(options)) + 1)

    hexed = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.base64(F.unhex(hexed))
    plain = F.translate(mixed, "+/=", "abc")
    word, other, count = pick("word", words[:500]), pick("other", words[:500]), number("count", 9000) + 1000
    long_values = [
        F.substr(hexed, F.lit(1), 16 + number("cut", 48)), F.substring(hexed, 1, 40), F.substring(hexed, 1, 32),
        F.upper(F.substring(hexed, 1, 40)), F.substr(plain, F.lit(1), 16 + number("cut", 27)), mixed,
        F.regexp_replace(F.substring(hexed, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
    ]
    passwords = [
        F.concat(F.initcap(word), count, pick("symbol", ["!", "&3", "#", "$x", ""])), F.concat(word, pick("symbol", ["!", "2!", "_7"]), F.initcap(other)),
        F.substr(plain, F.lit(1), 8 + number("cut", 8)), F.concat(F.translate(word, "aeio", "4310"), F.lit("pw"), count % 100),
        F.translate(F.substring(hexed, 1, 10), "0123456789", "kqzvwtpmrs"),
        F.concat(F.substring(plain, 1, 3), pick("symbol", ["#", "!", "%", "@", "&"]), F.substring(plain, 4, 4)),
    ]
    services = [
        F.concat(F.lit("AKIA"), F.upper(F.substring(plain, 1, 16))), F.concat(F.lit("ghp_"), F.substring(plain, 1, 36)),
        F.concat(F.lit("sk_live_"), F.substring(plain, 1, 24)), F.concat(F.lit("AIza"), F.substring(plain, 1, 35)),
    ]
    harmless = [
        word, F.initcap(word), F.concat(word, other), F.concat(word, F.substring(other, 1, 3)), F.concat_ws("-", word, other, count), F.concat_ws("_", word, other), F.concat(F.lit("your-"), word, F.lit("-here-"), count),
        F.lit("changeme123"), F.concat(F.lit("${"), F.upper(word), F.lit("}")), F.lit("********"), F.concat(F.lit("EXAMPLEKEY"), F.upper(F.substring(plain, 1, 10))),
        F.concat(F.lit("get_"), word, F.lit("()")), F.concat(F.lit("images/"), word, F.lit("-page-"), count), F.concat_ws(".", F.lit("config"), word, other),
    ]
    announced = F.when(number("place", 4) == 0, pick("at", _SECRET_PLACES)).otherwise(F.concat(pick("name", _NAMES), pick("assign", _ASSIGN)))
    elsewhere, kind = pick("at", _HARMLESS_PLACES), F.col("id") % 10
    quote = F.regexp_extract("place", "[\"']$", 0)
    return (
        spark.range(size).select(
            F.when(kind < 2, pick("value", long_values)).when(kind < 4, pick("value", passwords)).when(kind == 4, pick("value", services))
            .when(kind < 8, pick("value", long_values)).otherwise(pick("value", harmless)).alias("candidate"),
            F.when((kind < 4) | (kind == 8), announced).otherwise(elsewhere).alias("place"),
            pick("path", _PATHS).alias("path"), word.alias("word"), other.alias("other"), (kind < 5).alias("real"),
        )
        .select(
            "candidate", F.concat_ws(" ", "word", "place").alias("before"),
            F.concat(F.when(F.col("place").contains("://"), "@db.host/x").otherwise(quote), F.lit(" "), F.col("other")).alias("after"),
            "path", (F.col("real") & ~F.col("path").rlike("^(tests|docs)/")).cast("double").alias("label"),
        )
    )


def train_filter(findings: DataFrame, trees: int = 30, depth: int = 9, words: list[str] | None = None) -> SecretFilter:
    """Train the forest on labelled findings (``candidate, before, after, path, label`` with 1 for a credential)."""
    model = SecretFilter(dictionary(load_ranks(ranks_file())) if words is None else words)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label")
    model.forest = forest.fit(model.features(findings.na.fill("")).select("features", "label").coalesce(1))
    return model


def _in_word(word: Column, last: Column, last_but_one: Column) -> Column:
    """The candidates of one word: by form, assigned in it or by the words before it, and in a URL."""
    assigned = F.transform(F.regexp_extract_all(word, F.lit(ASSIGNED), F.lit(1)), lambda x: F.regexp_replace(x, r"&\w+=.*$", ""))
    names = last.rlike(NAME + r"[:=]+[\"']?$") | (last.rlike("^[:=]+$") & last_but_one.rlike(NAME + "$"))
    value = F.when(word.rlike("^[\"'`]"), F.regexp_extract(word, "^[\"'`]([^\"'`]*)", 1)).otherwise(F.rtrim(word, F.lit(".,;:)\"'`")))
    found = F.array_distinct(F.concat(
        F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)), assigned,
        F.regexp_extract_all(word, F.lit(URL_PASSWORD), F.lit(1)),
        F.when(names & (F.length(value) >= 6), F.array(value)).otherwise(F.array().cast("array<string>")),
    ))
    # Of candidates that lie inside one another the longest counts.
    return F.filter(found, lambda x: (x != "") & ~F.exists(found, lambda y: (F.length(y) > F.length(x)) & F.contains(y, x)))


def candidates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None
) -> DataFrame:
    """Every candidate of the whole texts: ``doc_id, candidate, before, after, path``.

    ``before`` has the two words before the candidate's own word and that
    word's beginning, ``after`` the rest of the word and the next one.  A
    candidate that a word holds twice is one candidate.
    """
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    words = F.split("text", r"\s+")
    one = F.array(F.lit(""))
    around = F.arrays_zip(
        words.alias("word"), F.concat(one, words).alias("last"), F.concat(one, one, words).alias("last_but_one"),
        F.concat(F.slice(words, 2, F.size(words)), one).alias("next"),
    )
    likely = F.filter(around, lambda x: x["word"].rlike(f"{CANDIDATE}|://|[:=]") | x["last"].rlike("[:=][\"']?$"))
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), path.alias("path"))
        .where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(NAME + r"\s*[:=]") | F.col("text").rlike(URL_PASSWORD))
        .select("doc_id", "path", F.explode(likely).alias("w"))
        .withColumn("candidate", F.explode(_in_word(F.col("w.word"), F.col("w.last"), F.col("w.last_but_one"))))
        .withColumn("at", F.instr("w.word", F.col("candidate")))
        .select(
            "doc_id", "candidate",
            F.concat_ws(" ", "w.last_but_one", "w.last", F.expr("substring(w.word, 1, at - 1)")).alias("before"),
            F.concat_ws(" ", F.expr("substring(w.word, at + length(candidate))"), "w.next").alias("after"),
            "path",
        )
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Every candidate with the forest's judgement.

    Returns ``doc_id, candidate, before, score, is_secret``; a document can
    have several rows and a text without candidates has none, nor has a null or
    empty one.  Repeated rows give repeated findings, and a null id is kept.
    """
    judged = model.forest.transform(model.features(candidates(docs, id_col, text_col, path_col))).withColumn("score", vector_to_array("probability")[1])
    return judged.select("doc_id", "candidate", "before", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(
    docs: DataFrame, model: SecretFilter, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The same documents with every credential replaced by ``[SECRET]``; all other columns stay."""
    rows, names = numbered(docs)
    own_id, text = names[id_col], names[text_col]
    secrets = (
        scan_secrets(rows, model, own_id, text).where("is_secret")
        .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("candidate").alias("secrets"))
    )
    # Longer ones first, so that none is replaced inside another.
    longest = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(longest, F.col(text), lambda text, secret: F.replace(text, secret, F.lit("[SECRET]")))
    return (
        rows.join(secrets, F.col(own_id).eqNullSafe(F.col("of")), "left")
        .withColumn(text, F.when(F.col("secrets").isNull(), F.col(text)).otherwise(clean))
        .select(*(F.col(new).alias(old) for old, new in names.items()))
    )
