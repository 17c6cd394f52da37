SELECT * FROM delivery_features
