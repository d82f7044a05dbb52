"""Prediction, clustering and graph models. Each is fitted on the tables in `data_dir` and returns a DataFrame."""

from stallbook.models.anomalies import unusual_customer_months
from stallbook.models.completion import completion_time_model
from stallbook.models.forecast import category_demand_forecast
from stallbook.models.matching import customer_fuzzy_matching
from stallbook.models.networks import craftsman_influence, customer_identity_clusters
from stallbook.models.product_types import product_type_model
from stallbook.models.recommendations import craftsman_recommendations
from stallbook.models.repeat_purchase import repeat_purchase_model
from stallbook.models.segments import customer_segments

__all__ = [
    "category_demand_forecast",
    "completion_time_model",
    "craftsman_influence",
    "craftsman_recommendations",
    "customer_fuzzy_matching",
    "customer_identity_clusters",
    "customer_segments",
    "product_type_model",
    "repeat_purchase_model",
    "unusual_customer_months",
]
