-- Children with their parent's user id; children of unknown parents dropped.
SELECT ch.id AS child_id, ch.date_birth, ch.gender, p.user_id
FROM children ch JOIN parents p ON p.id = ch.parent_id
