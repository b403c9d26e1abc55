SELECT row_id, name_in(full_name) AS full_name, phone_in(phone) AS phone, email_in(email) AS email
FROM customer_feed
