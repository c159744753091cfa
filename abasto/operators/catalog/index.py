"""The search index: per-store stock and an inverted index of each tenant's products.

A product is indexed under each trigram of its words, under its phonetic code with each position replaced by a wildcard
in turn, and under the empty key. The vocabulary holds the number of products per index key (the ``entry`` column).

An index can be built for a single job, covering only the requested stores, or persisted for reuse. Persisted tables are
partitioned by a hash bucket of their lookup key, such as tenant and store, which bounds the partition count. Readers
join on the buckets they need, so Spark's dynamic partition pruning skips the rest.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    concat,
    count,
    explode_outer,
    left,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
)

from abasto.functions.text import SOUND_CODE_LENGTH, sound_code
from abasto.operators.catalog.shelves import in_stock, listable_products
from abasto.operators.joins import (
    estimate_size_bytes,
    is_broadcastable,
    key_hash,
    split_by_membership,
    skew_join,
)
from abasto.sources.schemas import PRODUCT_KEY, STORE_KEY
from abasto.sources.scratch import materialize, create_scratch_folder
from abasto.sources.store import Replace, VersionedStore, Version
from abasto.sources.tables import Tables

GRAM_LENGTH = 3
# Number of leading characters of a product's search text used to compute its phonetic code.
SOUND_SPAN = 60

ENTRY = ["entry", "tenant"]
# Maps each table of a persisted index to the key that is hashed to choose a row's partition.
FOLDER_KEYS = {
    "stock": STORE_KEY,
    "products": PRODUCT_KEY,
    "postings": ENTRY,
    "vocabulary": ENTRY,
}
_STORED_NAMES = {name: f"search_{name}" for name in FOLDER_KEYS}

MIN_FOLDERS = 4
MAX_FOLDERS = 4096
_BYTES_PER_FOLDER = 32 << 20
_FOLDERS = "index_folders"


def extract_ngrams(text: str) -> Column:
    """Return the distinct character n-grams of length ``GRAM_LENGTH`` that do not cross a word boundary."""
    return array_distinct(
        regexp_extract_all(text, lit(f"(?=([^ ]{{{GRAM_LENGTH}}}))[^ ]"), 1)
    )


def phonetic_index_keys(code_column: str) -> Column:
    """Return a phonetic code's wildcard keys. Two codes share a key if and only if they differ in at most one position."""
    return array(
        *(
            overlay(code_column, lit("?"), position)
            for position in range(1, SOUND_CODE_LENGTH + 1)
        )
    )


@dataclass(frozen=True)
class SearchIndex:
    """Positive ``stock`` per store, listable ``products`` with phonetic codes, ``postings`` and ``vocabulary``.

    ``folders`` is the number of hash partitions in a persisted index.
    """

    stock: DataFrame
    products: DataFrame
    postings: DataFrame
    vocabulary: DataFrame
    folders: int | None = None

    @classmethod
    def of(cls, stock: DataFrame, products: DataFrame) -> "SearchIndex":
        index_keys = concat(
            array(lit("")), extract_ngrams("search_text"), phonetic_index_keys("sound")
        )
        postings = products.select(
            *PRODUCT_KEY, explode_outer(index_keys).alias("entry")
        ).filter("entry IS NOT NULL")
        return cls(
            stock,
            products,
            postings,
            postings.groupBy(*ENTRY).agg(count("*").alias("n_products")),
        )

    @classmethod
    def stored(cls, version: Version) -> "SearchIndex":
        if _FOLDERS not in version.notes:
            raise ValueError(f"{version.root} holds no search index")
        return cls(
            *map(version.read_split, _STORED_NAMES.values()), version.notes[_FOLDERS]
        )

    def under(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Return the named table, pruned to the partitions of ``lookup_keys`` if persisted. Other keys may remain."""
        table = getattr(self, name)
        if "bucket_folder" not in table.columns:
            return table
        # Dynamic partition pruning only applies if this side has its own filter. It has at most one row per partition.
        buckets = (
            lookup_keys.select(_bucket(name, self.folders))
            .filter("bucket >= 0")
            .distinct()
        )
        buckets = buckets.selectExpr("string(bucket) AS bucket_folder")
        return table.join(broadcast(buckets), "bucket_folder", "left_semi").drop(
            "bucket", "bucket_folder"
        )


def get_index_for_requests(
    requests: DataFrame, tables: Tables, stored_index: SearchIndex | None = None
) -> SearchIndex:
    """Return an index limited to the requested stores' stock and products, read from ``stored_index`` or built on demand."""
    stores = requests.select(*STORE_KEY).distinct()
    if stored_index:
        stock = materialize(
            skew_join(
                stored_index.under("stock", stores), stores, STORE_KEY, "left_semi"
            ),
            "stock",
        )
        products = skew_join(
            stored_index.under("products", stock),
            stock.select(*PRODUCT_KEY).distinct(),
            PRODUCT_KEY,
            "left_semi",
        )
        return replace(
            stored_index,
            stock=stock,
            products=materialize(products, "stocked-products"),
        )
    stock = materialize(
        in_stock(skew_join(tables["inventory"], stores, STORE_KEY, "left_semi")),
        "stock",
    )
    filtered_tables = tables.with_table(
        "products", _prefilter_in_stock(tables["products"], stock)
    )
    return SearchIndex.of(
        stock,
        materialize(
            _get_products_with_phonetic_code(filtered_tables), "stocked-products"
        ),
    )


def publish_index(
    tables: Tables, store: VersionedStore, folders: int = 0, stock_only: bool = False
) -> Version:
    """Publish the index for all stores as a new version. By default, ``folders`` is derived from the inventory size.

    Stock changes far more often than products do, so ``stock_only`` rewrites only the stock table.
    """
    latest_version = store.latest()
    if stock_only:
        folders, index_tables = SearchIndex.stored(latest_version).folders, {
            "stock": in_stock(tables["inventory"])
        }
    else:
        index = SearchIndex.of(
            in_stock(tables["inventory"]),
            materialize(_get_products_with_phonetic_code(tables), "listable-products"),
        )
        index_tables = {name: getattr(index, name) for name in FOLDER_KEYS}
        default_folders = max(
            estimate_size_bytes(tables["inventory"]) // _BYTES_PER_FOLDER, MIN_FOLDERS
        )
        folders = min(folders or default_folders, MAX_FOLDERS)

    def partition_by_bucket(name: str, df: DataFrame) -> Replace:
        bucketed = df.select("*", _bucket(name, folders)).hint("rebalance", "bucket")
        return Replace(bucketed, split_by="bucket")

    changes = {
        _STORED_NAMES[name]: partition_by_bucket(name, df)
        for name, df in index_tables.items()
    }
    return store.publish(
        latest_version,
        changes,
        **tables.notes_for(latest_version),
        **{_FOLDERS: folders},
    )


def load_index(spark: SparkSession, folder: str | None) -> SearchIndex | None:
    """Load the latest index persisted in ``folder``, or return None if no folder is given."""
    return (
        SearchIndex.stored(VersionedStore(spark, folder).latest()) if folder else None
    )


class RefreshableIndex:
    """A persisted index for long-running jobs that need to pick up new versions.

    Opening a table lists its thousands of partition directories, so only tables that have changed are reloaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = VersionedStore(spark, folder)
        self._version = self._store.latest()
        self._index = SearchIndex.stored(self._version)

    def latest(self) -> SearchIndex:
        version = self._store.latest()
        reloaded_tables = {
            name: version.read_split(table)
            for name, table in _STORED_NAMES.items()
            if version.tables[table] != self._version.tables[table]
        }
        self._version, self._index = version, replace(
            self._index, **reloaded_tables, folders=version.notes[_FOLDERS]
        )
        return self._index


def publish_temp_index(tables: Tables) -> str:
    """Publish a temporary index with the same lifetime as other intermediate tables, and return its path."""
    return publish_index(
        tables,
        VersionedStore(
            tables.spark, create_scratch_folder(tables.spark, "search-index")
        ),
    ).root


def _prefilter_in_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Filter products to those in ``stock``.

    A large catalog is filtered without a shuffle; the few false positives are dropped by the later join to stock.
    """
    if is_broadcastable(products):
        return skew_join(
            products, stock.select(*PRODUCT_KEY).distinct(), PRODUCT_KEY, "left_semi"
        )
    return split_by_membership(products, stock, PRODUCT_KEY)[0]


def _get_products_with_phonetic_code(tables: Tables) -> DataFrame:
    return listable_products(tables).withColumn(
        "sound", sound_code(left("search_text", lit(SOUND_SPAN)))
    )


def _bucket(name: str, folders: int) -> Column:
    return pmod(key_hash(FOLDER_KEYS[name]), folders).alias("bucket")
