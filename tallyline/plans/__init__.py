"""End-to-end jobs over a data folder: ``batch``, ``streams``, the ``jobs`` command line
and the reference SQL of each batch job."""
