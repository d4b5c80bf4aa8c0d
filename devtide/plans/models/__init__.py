"""Models for imputation and forecasting. Predictive models reserve a holdout set for evaluation."""
