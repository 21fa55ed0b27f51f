"""crawlnote: annotate web-crawl indexes with host- and URL-keyed tables on Spark.

The library has three parts:

* builders (``crawlnote.plans``) turn raw sources -- directory dumps, blocklist
  feeds, page scores, tag lists, rankings, wiki category graphs and wiki source
  lists -- into annotation tables keyed by SURT host name or SURT URL key;
* operators (``crawlnote.operators``) join any number of annotations to a
  partitioned crawl index, merge annotation datasets N ways, and answer host
  lookups, prefix lookups, top-k and free SQL queries over the result;
* sources and sinks (``crawlnote.sources``) read partitioned, manifest-pruned,
  lenient-TSV and schema-merged inputs and write CSV, Parquet, JSON lines and
  key-sorted annotation files.

Everything is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into Parquet scans and picks join strategies.
"""

__version__ = "0.1.0"
