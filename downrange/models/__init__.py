"""ML jobs on the stored tables: prediction, imputation, clustering and outlier detection.

Supervised jobs assign each row a ``role``. Models are fitted on ``train`` rows only,
``test`` rows are held out for evaluation, and ``score`` rows are unlabelled.
"""
