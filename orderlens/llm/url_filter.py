"""Filter URLs by a few host and path rules and a blocklist of any size, without UDFs.

The blocklist is summarized in a blocked Bloom filter: all bits for a URL are in one 256-bit block,
so a single broadcast lookup tests them. Most URLs are ruled out there and are never shuffled. The
remaining candidates are hash joined with the blocklist to remove false positives.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import ascii_lower, null_to_empty
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(?i)(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)|^\z"
_BLOCK_WORD_COLUMNS = [f"bits_{index}" for index in range(4)]
_BLOCK_BITS = 64 * len(_BLOCK_WORD_COLUMNS)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


class BloomFilter:
    """A blocked Bloom filter over one column, stored as at most ``max_blocks`` rows of 40 bytes.

    The size limit makes it safe to broadcast. Exceeding its capacity only increases the false
    positive rate.
    """

    def __init__(
        self, keys_df: DataFrame, key: str, bits_per_key: int, max_blocks: int
    ):
        num_blocks = min(
            max(math.ceil(keys_df.count() * bits_per_key / _BLOCK_BITS), 1), max_blocks
        )
        self._block = F.pmod(F.xxhash64(key), F.lit(num_blocks))
        probe_hash = F.xxhash64(F.lit("bits"), key)
        one = F.lit(1).cast("long")
        # Set two bits per 64-bit word of the block, each indexed by six bits of the hash.
        bits = [
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(probe_hash, offset).bitwiseAND(63).cast("int"),
            )
            for offset in range(0, 12 * len(_BLOCK_WORD_COLUMNS), 6)
        ]
        self._masks = {
            word: a.bitwiseOR(b)
            for word, a, b in zip(_BLOCK_WORD_COLUMNS, bits[::2], bits[1::2])
        }
        self._table = keys_df.groupBy(self._block.alias("block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in self._masks.items())
        )

    def probe(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a flag for whether each row's key may be in the filter, with no false negatives."""
        joined_df = df.join(
            F.broadcast(self._table), self._block == F.col("block"), "left"
        )
        mask_matches = (
            F.col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in self._masks.items()
        )
        return joined_df.select(
            *df.columns, reduce(operator.and_, mask_matches).alias(output_column)
        )


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_blocks: int = 1 << 20,
) -> DataFrame:
    """Return each page's ID, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed``.

    The longest matching rule applies, with ties going to the first in ``rules``. If none matches, a
    page is blocked when its canonical URL equals that of a ``url`` in ``blocklist_df``, and allowed
    otherwise.

    A null URL, or one without ``://``, has an empty host and path, never matches the blocklist and
    is allowed. Duplicate pages are preserved, blocklist entries are deduplicated, and other columns
    are ignored. Either input may be empty.
    """
    blocked_urls_df = blocklist_df.select(
        canonical_url(null_to_empty("url")).alias("canonical")
    )
    blocked_urls_df = materialize(
        blocked_urls_df.filter("canonical != ''")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    url = null_to_empty("url")
    parsed_df = pages_df.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    )
    probed_df = BloomFilter(
        blocked_urls_df, "canonical", bits_per_url, max_blocks
    ).probe(parsed_df, "possible")
    candidates_df = join_lookup(
        probed_df.filter("possible"), blocked_urls_df, "canonical"
    )
    checked_df = candidates_df.unionByName(
        probed_df.filter("NOT possible"), allowMissingColumns=True
    )
    matched_rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return checked_df.select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], blocklist_verdict).alias("verdict"),
        "canonical",
        F.isnotnull("listed").alias("listed"),
    )


def url_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Removes the scheme, user info, ``www.``, default port, index file, trailing slash, tracking
    parameters and fragment. Lowercases the host and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/)|/(index\.(html?|php))?\z", "")
    query_params = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(query_params, lambda p: ~p.rlike(_TRACKING_PARAM_PATTERN))
        ),
        "&",
    )
    return F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    rule_matches = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name string, verdict string>")
    )
