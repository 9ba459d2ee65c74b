${document_readings}
