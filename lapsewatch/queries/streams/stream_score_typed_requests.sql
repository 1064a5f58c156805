SELECT request_id, * EXCLUDE (request_id, prediction_id, model_version) FROM $typed_prediction_log
