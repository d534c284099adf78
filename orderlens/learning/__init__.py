"""Models trained on orders to impute missing values and detect anomalies that static rules miss."""
