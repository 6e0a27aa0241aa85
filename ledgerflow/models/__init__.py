"""Machine learning jobs built on the fact tables: churn, segmentation, recommendations, forecasting and risk."""
