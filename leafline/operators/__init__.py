"""DataFrame -> DataFrame building blocks of the jobs in ``leafline.plans``."""
