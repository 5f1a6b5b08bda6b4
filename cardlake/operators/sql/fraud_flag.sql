-- uses: typed_export
SELECT row_id, fraud_label, is_fraud FROM typed_export
