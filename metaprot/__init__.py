"""metaprot: protein abundance from sequence-alignment hits, as Spark DataFrame jobs.

The package turns read-versus-protein alignment hits into protein-cluster abundance
(keep each read's near-best hits, split the read's unit weight equally among them,
sum per cluster), annotates abundance with GO terms, UniRef50 clusters and taxonomy,
answers function/taxon searches across samples, and compares assembled-protein
evidence with raw-read evidence for bacterial isolates through totals, cumulative
distributions, matrices, statistics and clustering.

Layout:
    sources/    readers for hit files, isolate hits, the ID mapping, sequences; sinks
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    plans/      the end-to-end jobs, each a function of (spark, tables_dir)
    streaming/  the incremental, file-stream form of the sample abundance job
"""

__version__ = "0.1.0"
