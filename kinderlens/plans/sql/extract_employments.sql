-- Employments with the teacher's user id; unknown teachers dropped.
SELECT e.id, e.teacher_id, e.center_id, e.class_in_charge_id, t.user_id, e.date_approved, e.is_approved, e.date_left
FROM employments e JOIN teachers t ON t.id = e.teacher_id
