"""DataFrame-to-DataFrame operators of the churn pipeline.

Each module covers one stage: cleaning the feed (``panel``), the price index
(``price_index``), features (``features``), the first-churn cut and time split
(``churn``), medians (``medians``), imputation and scaling (``preprocess``),
the linear model (``model``), neighbour search and oversampling
(``neighbours``, ``smote``) and forecasting (``forecast``).
"""
