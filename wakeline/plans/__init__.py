"""Predefined jobs for the inventory, product and warehouse tables.

Every public function in the ``jobs`` module of a sub-package is a job. It takes a SparkSession and
a data directory (see :class:`wakeline.sources.dataset.Dataset`) and returns a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Most jobs have a companion ``.sql`` file that defines their expected result in plain SQL; see
:mod:`wakeline.plans.definitions`.
"""
