"""Machine learning models for expected premiums, early churn, premium forecasting and customer segmentation."""
