"""meteorica: a PySpark library for catalogues of dated, geolocated and classified specimens.

The library ingests raw catalogue downloads, CSV snapshot files and JSON sample feeds,
cleans and classifies the records, and computes the tables behind a specimen dashboard:
class-by-mass cross-tabs, discovery timelines, map points, cumulative spatial density and
a searchable, paged, exportable table view.  Everything is expressed with Spark's own
DataFrame functions so that Catalyst and whole-stage code generation do the work.

Layout:

* ``meteorica.functions``  Column -> Column conversions, labels and rule tables.
* ``meteorica.operators``  DataFrame -> DataFrame steps (cleaning, search, summaries).
* ``meteorica.sources``    Readers and writers: CSV lines, JSON bodies, snapshots, exports.
* ``meteorica.plans``      Jobs that read the input tables and compose the operators.
* ``meteorica.streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
