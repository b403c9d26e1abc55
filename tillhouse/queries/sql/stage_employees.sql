WITH cells AS MATERIALIZED (
    SELECT
        row_id, tenant_id, batch_date, cleaned(employee_code) AS employee_code, name_in(full_name) AS full_name,
        cleaned(gender) AS sex, time_in(birth_date)::DATE AS born, phone_in(phone) AS phone, email_in(email) AS email,
        cleaned(job_title) AS title, cleaned(department) AS unit, cleaned(shift) AS turn,
        time_in(hire_date)::DATE AS hired, time_in(leave_date)::DATE AS gone
    FROM employee_feed
)
SELECT
    row_id, tenant_id, batch_date, employee_code, full_name, gender_label(sex) AS gender,
    if(born > batch_date, NULL, born) AS birth_date,
    phone, email,
    coalesce(position_label(title), titled(title)) AS job_title,
    coalesce(department_label(unit), titled(unit)) AS department,
    coalesce(shift_label(turn), titled(turn)) AS shift,
    if(hired > batch_date, NULL, hired) AS hire_date,
    if(gone > batch_date, NULL, gone) AS leave_date,
    leave_date IS NULL AS is_active,
    coalesce(year(batch_date) - year(birth_date) - (strftime(batch_date, '%m%d') < strftime(birth_date, '%m%d'))::INT,
        0)::INT AS age,
    if(coalesce(leave_date, batch_date) - hire_date BETWEEN 0 AND 36500,
        coalesce(leave_date, batch_date) - hire_date, 0)::INT AS tenure_days,
    round(least(tenure_days / 365.25, 50), 1)::DECIMAL(3, 1) AS tenure_years
FROM cells
QUALIFY row_id = max(row_id) OVER (PARTITION BY tenant_id, batch_date, employee_code)
    AND employee_code || full_name IS NOT NULL
