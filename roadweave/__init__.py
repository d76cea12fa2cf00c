"""roadweave: road-network analytics on Spark DataFrames.

The package turns an OpenStreetMap extract into a directed road network and runs
network, snapping, routing and geometry jobs over whole tables.  Every job is a
function from DataFrames to a DataFrame built from Spark's built-in expressions,
so Catalyst plans it and the work spreads over the cluster.

Layout:

* ``functions``  - Column expressions: distances, bearings, tags, WKT.
* ``sources``    - readers and writers with declared schemas.
* ``operators``  - table-level jobs: conversion, snapping, paths, geometry.
* ``plans``      - named end-to-end jobs that read the input tables of a folder.
* ``streaming``  - the continuous ping snapping job.
"""

__version__ = "0.1.0"
