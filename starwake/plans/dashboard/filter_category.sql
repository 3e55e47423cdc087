SELECT * FROM $attach_labels WHERE topic_reclassified = 'DE'
