"""Catalog jobs. Every public job takes ``(spark, root)``, where ``root`` is the
folder holding the input tables, and returns a DataFrame. Jobs that store a
stage write it under a fresh folder of the session's shared checkpoint folder
and return the stored table."""
