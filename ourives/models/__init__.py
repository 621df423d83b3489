"""Models trained on clean data: segmentation, churn, ratings, recommendations and demand."""
