SELECT request_id, reject_reason, bad_fields FROM $decoded_typed_requests
