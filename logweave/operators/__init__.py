"""DataFrame-to-DataFrame operators: ingest, traffic windows, reports, words, hosts and servers."""
