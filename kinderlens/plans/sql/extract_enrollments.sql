-- Every enrollment as stored.
SELECT id, child_id, center_id, belong_to_class_id, date_approved, is_approved, date_left FROM enrollments
