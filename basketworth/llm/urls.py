"""Judging of web addresses by host and path rules and by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over
an address.  A term counts only between boundaries, so that "bets" is found in
"free-bets.example" but not in "alphabets".  One strict term rejects an
address; soft terms reject it when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of which one is enough to reject an address.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "milf", "camgirls", "escorts", "casino", "casinos", "free-bets", "sportsbook",
                "cheap-pills", "viagra", "cialis", "payday-loans", "warez", "keygen", "torrent-crack", "malware", "phishing")
#: Terms that reject an address only together with others.
SOFT_TERMS = ("adult", "sex", "nude", "cam", "dating", "bet", "bets", "betting", "poker", "slots", "jackpot", "pills", "pharmacy",
              "cheap", "discount", "free", "win", "prize", "loan", "loans", "crypto", "crack", "serial", "torrent", "ads", "track",
              "tracker", "click", "popup", "replica")

LOWER = {c: c + 32 for c in range(65, 91)}


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class Rules:
    """Verdicts for hosts with their subdomains and beginnings of paths; the longest rule that fits wins."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule and its verdict; of equally long rules the one with the longer host."""
        best: tuple[int, int, str | None, str | None] = (-1, -1, None, None)
        name = host
        while name:
            for begin, rule, verdict in self.by_host.get(name, ()):
                if path.startswith(begin) and (len(rule), len(name)) > best[:2]:
                    best = (len(rule), len(name), rule, verdict)
            name = name.partition(".")[2]
        return best[2:]


def vocabulary(strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term in (*soft, *strict):
        terms.add_word(term.lower(), (term.lower(), term in strict))
    terms.make_automaton()
    return terms


def term_hits(terms: ahocorasick.Automaton, url: str) -> tuple[list[str], list[str]]:
    """Distinct strict and soft terms that stand between characters other than ASCII letters and digits."""
    url, found = url.translate(LOWER), (set(), set())
    if len(terms):
        for end, (term, strict) in terms.iter(url):
            start = end - len(term) + 1
            around = url[max(0, start - 1):start] + url[end + 1:end + 2]
            if not any(c.isascii() and c.isalnum() for c in around):
                found[not strict].add(term)
    return sorted(found[0]), sorted(found[1])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Verdict for each row of ``pages`` (page_id, url).

    ``rules``: (``allow`` or ``block``, rule) like ``("block", "example.com/en/")``.
    Where no rule fits, one strict term or ``soft_limit`` different soft terms block the address.

    Returns page_id, host, path, rule (null if none fits), verdict, strict_terms
    and soft_terms.  An address that is null or has no ``://`` has an empty
    host and path; it is still searched for terms, and a null one is allowed.
    Repeated rows are judged alike.
    """
    schema = "page_id bigint, host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"
    names = ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
    known = Rules(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary(strict, soft)
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            matched = [known.match(*at) for at in zip(hosts, paths, strict=True)]
            hits = [term_hits(terms, url or "") for url in batch.column("url").to_pylist()]
            verdicts = [v or ("block" if h or len(s) >= soft_limit else "allow") for (_, v), (h, s) in zip(matched, hits, strict=True)]
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"), pa.array([r for r, _ in matched], pa.string()),
                 pa.array(verdicts, pa.string()), pa.array([h for h, _ in hits], texts), pa.array([s for _, s in hits], texts)], names=names)

    url = F.col("url").cast("string")
    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
            .mapInArrow(judge, schema))
