"""SURT keys and host extraction as Spark column expressions.

A host key (``surt_host_name``) reverses the dot-separated labels of a host and
joins them with commas, so ``blog.example.co.uk`` becomes ``uk,co,example,blog``
and every subdomain sorts right after its parent; a prefix match on the key is
then a range scan.  A URL key (``url_surtkey``) is the host key, an optional
non-default port, ``)`` and the path and query.

All functions here build JVM-side expressions (no Python UDFs), so key
derivation stays inside whole-stage code generation and runs on executors.
Unusable input gives NULL instead of an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL scheme as RFC 3986 defines it, followed by "://".
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_key(host) -> Column:
    """Host key of a host name.

    Lower-case, trim outer dots, drop a leading ``www.`` when a dot remains
    after it, reverse the labels and join them with commas.  ``www.com`` keeps
    its ``www`` and gives ``com,www``.  NULL when nothing but dots remains.
    """
    h = F.lower(_col(host))
    h = F.regexp_replace(h, r"^\.+|\.+$", "")
    h = F.regexp_replace(h, r"^www\.(?=.*\.)", "")
    return F.nullif(F.array_join(F.reverse(F.split(h, r"\.")), ","), F.lit(""))


def scheme(url) -> Column:
    """Lower-cased scheme of a URL, or '' when it has none."""
    return F.lower(F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.\-]*)://", 1))


def authority(url) -> Column:
    """Text between the first ``://`` and the next ``/``, as written (case,
    port and userinfo kept); NULL without ``://``."""
    u = _col(url)
    return F.when(u.contains("://"), F.regexp_extract(u, r"^.*?://([^/]*)", 1))


def _hostname_of_netloc(netloc: Column) -> Column:
    h = F.regexp_replace(netloc, r"^.*@", "")
    h = F.regexp_extract(h, r"^([^:]*)", 1)
    h = F.regexp_replace(F.lower(h), r"^\.+|\.+$", "")
    return h


def hostname(url) -> Column:
    """Host of a URL with a scheme: lower-cased, port and userinfo dropped,
    outer dots trimmed, ``www.`` kept.  NULL without a scheme, for an empty
    host, or when the value has surrounding blanks."""
    u = _col(url)
    netloc = F.regexp_extract(u, _SCHEME[:-3] + r"://([^/?#]*)", 1)
    h = _hostname_of_netloc(netloc)
    ok = u.rlike(_SCHEME) & (u == F.regexp_replace(u, r"(?U)^\s+|\s+$", ""))
    return F.when(ok & (h != ""), h)


def site(url) -> Column:
    """Site of a URL: a missing scheme is read as ``https://``, then the
    hostname rules apply and a leading ``www.`` is removed.  NULL when the
    result has no dot."""
    u = _col(url)
    full = F.when(u.contains("://"), u).otherwise(F.concat(F.lit("https://"), u))
    h = hostname(full)
    h = F.regexp_replace(h, r"^www\.", "")
    return F.when(h.contains("."), h)


def bare_domain(value) -> Column:
    """A bare domain: lower-cased and trimmed, trailing ``/`` removed, leading
    ``www.`` removed; NULL unless it has a dot and more than 3 characters."""
    d = F.lower(_col(value))
    d = F.regexp_replace(d, r"(?U)^\s+|\s+$", "")
    d = F.regexp_replace(d, r"/+$", "")
    d = F.regexp_replace(d, r"^www\.", "")
    return F.when(d.contains(".") & (F.length(d) > 3), d)


def url_key(url) -> Column:
    """URL key: host key of the URL's host, ``:port`` unless the port is the
    scheme's default (80 for http, 443 for https), ``)``, then the path and
    query as written, or ``/``.  Scheme, userinfo and fragment are dropped.
    A URL without a scheme is read as host and path.  NULL for an empty host.
    """
    u = _col(url)
    parts = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*)://)?([^/?#]*)([^#]*)"
    sch = F.lower(F.regexp_extract(u, parts, 1))
    hostport = F.regexp_replace(F.regexp_extract(u, parts, 2), r"^.*@", "")
    path = F.regexp_replace(F.regexp_extract(u, parts, 3), r"^(?!/)", "/")
    host = F.regexp_extract(hostport, r"^([^:]*)", 1)
    port = F.regexp_extract(hostport, r":([^:]*)$", 1)
    scheme_port = F.concat(sch, F.lit(":"), port)
    port_part = F.when(scheme_port.rlike(r"^(http:80|https:443|[^:]*:)$"), F.lit("")).otherwise(
        F.concat(F.lit(":"), port))
    return F.concat(host_key(host), port_part, F.lit(")"), path)


def host_of_url_key(key) -> Column:
    """The host part of a URL key: its text before the first ``)``."""
    return F.substring_index(_col(key), ")", 1)


# ---------------------------------------------------------------------------
# Lookup terms
# ---------------------------------------------------------------------------


class LookupTermError(ValueError):
    """A lookup term that cannot be turned into a host key."""


def _py_host_key(host: str) -> str | None:
    h = host.lower()
    h = re.sub(r"^\.+|\.+$", "", h)
    h = re.sub(r"^www\.(?=.*\.)", "", h, flags=re.S)
    if not h:
        return None
    return ",".join(reversed(h.split(".")))


def normalize_term(term: str) -> tuple[str, str]:
    """Normalize one user lookup term into ``(key, tld)``.

    A term with no ``.`` or ``/`` is already a key: a final ``,*`` becomes
    ``,``, a bare word gains ``,`` (a TLD wildcard) and any other ``*`` or
    ``,,`` is an error.  Otherwise the term is a host or URL: a leading ``*.``
    means the host's subdomains (``<key>,``), a URL with a path beyond ``/``
    is an error, and the host gives its host key.  ``tld`` is the key's first
    label.  Raises :class:`LookupTermError` for a bad term.

    :func:`normalize_term_col` applies the same rules to a column of terms.
    """
    text = term.rstrip()
    key = _key_of_host(text) if re.search("[./]", text) else _key_of_key(text)
    if not key or ",," in key:
        raise LookupTermError(f"lookup term {term!r} names no host key")
    return key, key.partition(",")[0]


def _key_of_key(text: str) -> str | None:
    """A raw key as a lookup key: open at its end if it is a bare word or ends in ``,*``."""
    labels, star, rest = text.partition("*")
    if star and (rest or not labels.endswith(",")):
        return None
    return labels if "," in labels or not labels else f"{labels},"


def _key_of_host(text: str) -> str | None:
    """The lookup key of a host, ``*.`` host or URL without a path."""
    parts = re.fullmatch(rf"(?:{_SCHEME})?(?P<below>[*][.])?(?P<host>[^/]*)/?", text)
    key = _py_host_key(parts["host"]) if parts else None
    return key and key + "," * bool(parts["below"])


def normalize_term_col(term) -> Column:
    """Column version of :func:`normalize_term`: a struct of ``key``, ``tld``
    and ``error``; on error key and tld are NULL and error is true.

    Every intermediate value is referenced as few times as possible so the
    generated code stays small; :func:`with_normalized_terms` additionally
    materializes the key before deriving the TLD.
    """
    key, err = _normalized_key(_col(term))
    return F.struct(key.alias("key"), F.substring_index(key, ",", 1).alias("tld"), err.alias("error"))


def _normalized_key(term: Column) -> tuple[Column, Column]:
    t = F.regexp_replace(term, r"\s+$", "")
    is_key = ~t.rlike(r"[/.]")
    k1 = F.regexp_replace(t, r",\*$", ",")
    key_err = k1.rlike(r"\*|,,|^$")
    key_form = F.regexp_replace(k1, r"^([^,]*)$", "$1,")

    rest = F.regexp_replace(t, _SCHEME, "")
    has_path = rest.rlike(r"^[^/]*/.")
    host = F.substring_index(rest, "/", 1)
    wildcard = host.startswith("*.")
    hk = host_key(F.regexp_replace(host, r"^\*\.", ""))
    host_form = F.concat(hk, F.when(wildcard, F.lit(",")).otherwise(F.lit("")))
    host_err = has_path | F.coalesce(host_form.contains(",,"), F.lit(True))

    key = F.when(is_key, F.when(~key_err, key_form)).otherwise(F.when(~host_err, host_form))
    err = F.when(is_key, key_err).otherwise(host_err)
    return key, err


def with_normalized_terms(df, term: str = "term"):
    """Add ``key``, ``tld`` and ``error`` columns for the lookup terms in
    column ``term`` (the rules of :func:`normalize_term`)."""
    key, err = _normalized_key(F.col(term))
    staged = df.select("*", key.alias("key"), err.alias("error"))
    return staged.select(*[c for c in df.columns], "key", F.substring_index("key", ",", 1).alias("tld"), "error")
