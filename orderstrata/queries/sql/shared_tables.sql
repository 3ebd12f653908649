-- Table expressions that the other statements in this folder build on.
WITH
categories(raw, name, code) AS (VALUES
    ('电子产品', 'ELECTRONICS', 'ELEC'), ('服装鞋帽', 'CLOTHING', 'CLOTH'),
    ('家居用品', 'HOME', 'HOME'), ('办公用品', 'OFFICE', 'OTHER')),
statuses(raw, description, code) AS (VALUES
    ('PENDING', '待处理', 1), ('COMPLETED', '已完成', 2), ('SHIPPED', '已发货', 3), ('CANCELLED', '已取消', 4)),
cities(raw, tier, level, province) AS (VALUES
    ('北京', '一线城市', '一线', '北京市'), ('上海', '一线城市', '一线', '上海市'),
    ('广州', '一线城市', '一线', '广东省'), ('深圳', '一线城市', '一线', '广东省'),
    ('杭州', '新一线城市', '新一线', '浙江省'), ('南京', '新一线城市', '新一线', '其他省份'),
    ('武汉', '新一线城市', '新一线', '其他省份'), ('成都', '新一线城市', '新一线', '其他省份'),
    ('重庆', '新一线城市', '其他', '其他省份')),
carriers(raw, carrier) AS (VALUES
    ('138', '中国移动'), ('139', '中国移动'), ('188', '中国联通'), ('189', '中国联通'),
    ('133', '中国电信'), ('153', '中国电信')),

order_versions AS (
    SELECT 0::BIGINT AS seq, 'r' AS op, NULL::TIMESTAMP AS change_time, * FROM source_orders
    UNION BY NAME SELECT * EXCLUDE (arrival_time, old_row) FROM order_changes),
user_versions AS (
    SELECT 0::BIGINT AS seq, 'r' AS op, NULL::TIMESTAMP AS change_time, * FROM source_users
    UNION BY NAME SELECT * EXCLUDE (arrival_time, old_row) FROM user_changes),
placements AS (
    SELECT * FROM order_changes WHERE op = 'c' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),

json_columns(entity, name, kind) AS (VALUES
    ('order', 'order_id', 'id'), ('order', 'user_id', 'id'), ('order', 'product_name', 'text'),
    ('order', 'product_category', 'text'), ('order', 'quantity', 'count'), ('order', 'unit_price', 'money'),
    ('order', 'total_amount', 'money'), ('order', 'order_status', 'text'), ('order', 'order_time', 'time'),
    ('order', 'updated_at', 'time'), ('user', 'user_id', 'id'), ('user', 'username', 'text'),
    ('user', 'email', 'text'), ('user', 'phone', 'text'), ('user', 'city', 'text'),
    ('user', 'register_time', 'time'), ('user', 'updated_at', 'time')),
json_objects AS (
    SELECT origin, entity, seq, CASE WHEN json_valid(body) THEN body END AS doc
    FROM (
        SELECT 'topic' AS origin, 'order' AS entity, seq, record_value AS body FROM order_topic
        UNION SELECT 'topic', 'user', seq, record_value FROM user_topic
        UNION SELECT 'write', 'order', write_id, payload FROM order_writes)),
readable_objects AS (
    SELECT origin, entity, seq, doc
    FROM (
        SELECT *, coalesce(json_type(doc, '$.' || name), 'NULL') AS found, doc ->> name AS text
        FROM json_objects JOIN json_columns USING (entity)
        WHERE json_type(doc) = 'OBJECT' AND (origin, name) <> ('write', 'order_id'))
    GROUP BY ALL
    HAVING bool_and(found = 'NULL' OR CASE kind
        WHEN 'text' THEN found = 'VARCHAR'
        WHEN 'id' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'count' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN 'money' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DECIMAL(10, 2)) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?')
            AND try_cast(text AS TIMESTAMP) IS NOT NULL END)),
json_orders AS (
    SELECT origin, seq,
        try_cast(doc ->> 'order_id' AS BIGINT) AS order_id, try_cast(doc ->> 'user_id' AS BIGINT) AS user_id,
        doc ->> 'product_name' AS product_name, doc ->> 'product_category' AS product_category,
        try_cast(doc ->> 'quantity' AS INTEGER) AS quantity,
        try_cast(doc ->> 'unit_price' AS DECIMAL(10, 2)) AS unit_price,
        try_cast(doc ->> 'total_amount' AS DECIMAL(10, 2)) AS total_amount, doc ->> 'order_status' AS order_status,
        try_cast(doc ->> 'order_time' AS TIMESTAMP) AS order_time,
        try_cast(doc ->> 'updated_at' AS TIMESTAMP) AS updated_at, json_keys(doc) AS given
    FROM readable_objects WHERE entity = 'order'),
json_users AS (
    SELECT origin, seq, try_cast(doc ->> 'user_id' AS BIGINT) AS user_id, doc ->> 'username' AS username,
        doc ->> 'email' AS email, doc ->> 'phone' AS phone, doc ->> 'city' AS city,
        try_cast(doc ->> 'register_time' AS TIMESTAMP) AS register_time,
        try_cast(doc ->> 'updated_at' AS TIMESTAMP) AS updated_at
    FROM readable_objects WHERE entity = 'user'),
decoded_writes AS (
    SELECT w.* EXCLUDE (payload), j.* EXCLUDE (origin, seq, order_id), j.seq IS NOT NULL AS readable,
        coalesce(length(product_name) > 200 OR length(product_category) > 100 OR length(order_status) > 20, false)
            AS too_long
    FROM order_writes w LEFT JOIN json_orders j ON j.origin = 'write' AND j.seq = w.write_id),

-- Every change envelope with its route and the columns of its deciding image.
envelopes AS (
    SELECT DISTINCT seq, body, CASE WHEN json_valid(body) THEN body END AS doc,
        doc ->> '$.source.table' AS source_table,
        doc ->> 'op' AS op, if(op = 'd', doc -> 'before', doc -> 'after') AS image
    FROM capture_feed),
readable_images AS (
    SELECT seq
    FROM (
        SELECT *, coalesce(json_type(image, '$.' || name), 'NULL') AS found, image ->> name AS text
        FROM envelopes JOIN json_columns ON source_table = entity || 's')
    GROUP BY seq
    HAVING bool_and(CASE WHEN found = 'NULL' THEN name <> entity || '_id'
        WHEN kind = 'text' THEN found = 'VARCHAR'
        WHEN kind = 'money' THEN found = 'VARCHAR' AND try_cast(text AS DECIMAL(10, 2)) IS NOT NULL
        WHEN kind = 'count' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
        ELSE found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL END)),
routed AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'rejected'
            WHEN (source_table IN ('orders', 'users') AND op IN ('r', 'c', 'u', 'd')) IS NOT TRUE THEN 'skipped'
            WHEN seq IN (SELECT seq FROM readable_images) THEN source_table ELSE 'rejected' END AS route,
        CASE WHEN json_type(doc, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN epoch_ms((doc ->> 'ts_ms')::BIGINT) END
            AS change_time
    FROM envelopes),
captured AS (
    SELECT seq, route, op, change_time,
        (image ->> 'order_id')::BIGINT AS order_id, (image ->> 'user_id')::BIGINT AS user_id,
        image ->> 'product_name' AS product_name, image ->> 'product_category' AS product_category,
        (image ->> 'quantity')::INTEGER AS quantity, (image ->> 'unit_price')::DECIMAL(10, 2) AS unit_price,
        (image ->> 'total_amount')::DECIMAL(10, 2) AS total_amount, image ->> 'order_status' AS order_status,
        date_trunc('millisecond', make_timestamp((image ->> 'order_time')::BIGINT)) AS order_time,
        date_trunc('millisecond', make_timestamp((image ->> 'updated_at')::BIGINT)) AS updated_at
    FROM routed WHERE route = 'orders'
    UNION ALL BY NAME
    SELECT seq, route, op, change_time, (image ->> 'user_id')::BIGINT AS user_id, image ->> 'username' AS username,
        image ->> 'email' AS email, image ->> 'phone' AS phone, image ->> 'city' AS city,
        date_trunc('millisecond', make_timestamp((image ->> 'register_time')::BIGINT)) AS register_time,
        date_trunc('millisecond', make_timestamp((image ->> 'updated_at')::BIGINT)) AS updated_at
    FROM routed WHERE route = 'users'
    UNION ALL BY NAME
    SELECT seq, route FROM routed WHERE route IN ('skipped', 'rejected')),

-- Every order row and every user row of any origin, with all derived columns.
derived_orders AS (
    SELECT o.* REPLACE (trim(product_name, ' ') AS product_name),
        coalesce(c.name, 'OTHER') AS product_category_normalized, coalesce(c.code, 'OTHER') AS product_category_code,
        coalesce(s.description, '未知状态') AS order_status_desc, coalesce(s.code, 0) AS order_status_code,
        '¥' || total_amount::VARCHAR AS total_amount_yuan, strftime(order_time, '%Y-%m-%d') AS order_date,
        hour(order_time)::INTEGER AS order_hour, coalesce(isodow(order_time) > 5, false) AS is_weekend,
        TIMESTAMP '2024-01-15 12:00:00' AS run_clock
    FROM (
        SELECT 'shop' AS origin, * FROM order_versions
        UNION ALL BY NAME SELECT * EXCLUDE (given), 'u' AS op FROM json_orders WHERE origin = 'topic'
        UNION ALL BY NAME SELECT 'feed' AS origin, * EXCLUDE (username, email, phone, city, register_time)
        FROM captured WHERE route = 'orders'
        UNION ALL BY NAME SELECT 'early' AS origin, * FROM early_lake_orders) o
    LEFT JOIN categories c ON c.raw = product_category LEFT JOIN statuses s ON s.raw = order_status),
derived_users AS (
    SELECT u.*, substr(email, strpos(email, '@') + 1) AS email_domain, coalesce(p.carrier, '其他') AS phone_carrier,
        coalesce(c.level, '其他') AS city_level, coalesce(c.province, '其他省份') AS province,
        CASE WHEN city IS NOT NULL THEN coalesce(c.tier, '其他城市') END AS tier,
        strftime(register_time, '%Y-%m-%d') AS register_date, TIMESTAMP '2024-01-15 12:00:00' AS run_clock,
        ((epoch_us(run_clock) - epoch_us(register_time)) // 86400000000)::INTEGER AS user_age_days
    FROM (
        SELECT 'shop' AS origin, * FROM user_versions
        UNION ALL BY NAME SELECT *, 'u' AS op FROM json_users
        UNION ALL BY NAME SELECT 'feed' AS origin, seq, op, user_id, username, email, phone, city, register_time
        FROM captured WHERE route = 'users') u
    LEFT JOIN cities c ON c.raw = city LEFT JOIN carriers p ON p.raw = left(phone, 3)),

latest_orders AS (
    SELECT * FROM derived_orders WHERE order_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY origin, order_id) AND op <> 'd'),
latest_users AS (
    SELECT * FROM derived_users WHERE user_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY origin, user_id) AND op <> 'd'),
current_orders AS (SELECT * FROM latest_orders WHERE origin = 'shop'),
current_users AS (SELECT * FROM latest_users WHERE origin = 'shop'),
valid_orders AS (SELECT * FROM current_orders WHERE total_amount > 0),
ranked_orders AS (
    SELECT *, (rank() OVER (PARTITION BY order_date ORDER BY total_amount DESC))::INTEGER AS daily_order_rank,
        (rank() OVER (PARTITION BY order_date, product_category ORDER BY total_amount DESC))::INTEGER
            AS category_order_rank
    FROM valid_orders),
latest_sales AS (
    SELECT o.*, u.city, u.city_level, u.province, u.phone_carrier, u.register_time
    FROM latest_orders o LEFT JOIN latest_users u USING (origin, user_id)),
valid_sales AS (SELECT * FROM latest_sales WHERE origin = 'shop' AND total_amount > 0),

-- Wide orders, from the current rows or from logs that are replayed without their deletes.
wide_orders AS (
    SELECT origin, reading, o.seq, order_id, user_id, coalesce(username, 'Unknown User') AS username,
        coalesce(email, 'unknown@example.com') AS email, coalesce(phone, '00000000000') AS phone,
        coalesce(city, 'Unknown City') AS city, product_name, product_category, product_category_normalized, quantity,
        unit_price, total_amount, total_amount_yuan, order_status, order_status_desc, order_time, order_date,
        order_hour, register_time AS user_register_time, coalesce(tier, '未知') AS user_city_tier,
        o.run_clock AS join_time
    FROM (
        SELECT 'current' AS reading, * FROM latest_orders WHERE total_amount > 0 AND user_id IS NOT NULL
        UNION ALL
        SELECT 'replayed', * FROM derived_orders
        WHERE op <> 'd' AND total_amount > 0 AND order_id IS NOT NULL AND user_id IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY origin, order_id)) o
    LEFT JOIN (
        SELECT 'current' AS reading, * FROM latest_users
        UNION ALL
        SELECT 'replayed', * FROM derived_users WHERE op <> 'd'
        QUALIFY seq = max(seq) OVER (PARTITION BY origin, user_id)) u USING (origin, reading, user_id)),
served_rows AS (
    SELECT seq, order_id, user_id, username, email, phone, city, product_name, product_category, quantity, unit_price,
        total_amount, order_status, order_time, user_register_time, join_time AS processed_time,
        join_time AS updated_at
    FROM wide_orders WHERE origin = 'shop' AND reading = 'replayed'),

-- Summary and metrics of the topics, and of the shop in both designs. Quotients are rounded in whole numbers.
summaries AS (
    SELECT *, (sign(total_amount) * ((2 * abs(total_amount * 100)::HUGEINT + priced) // (2 * priced)) * 0.01)
        ::DECIMAL(10, 2) AS rounded_mean, total_amount::DOUBLE / priced AS exact_mean
    FROM (
        SELECT design, order_date AS stat_date, city_level, product_category_code, count(*) AS order_count,
            sum(total_amount)::DECIMAL(20, 2) AS total_amount, nullif(count(total_amount), 0) AS priced,
            count(DISTINCT user_id) AS unique_users, count(*) FILTER (is_weekend) AS weekend_orders,
            max(run_clock) AS stat_time
        FROM (
            SELECT if(origin = 'shop', 'layered', origin) AS design, * FROM latest_sales
            UNION ALL SELECT 'lake', * FROM valid_sales WHERE city_level IS NOT NULL)
        GROUP BY ALL)),
metrics AS (
    SELECT design, stat_date AS metric_date, city_level, sum(order_count)::BIGINT AS total_orders,
        sum(total_amount)::DECIMAL(20, 2) AS total_revenue, avg(exact_mean) AS exact_mean,
        (sign(sum(rounded_mean)) * ((2 * abs(sum(rounded_mean) * 100)::HUGEINT + count(rounded_mean))
            // nullif(2 * count(rounded_mean), 0)) * 0.01)::DECIMAL(10, 2) AS rounded_mean,
        first(product_category_code ORDER BY order_count DESC, product_category_code) AS top_category,
        ((20000 * sum(weekend_orders) + sum(order_count)) // (2 * sum(order_count)) * 0.0001)::DECIMAL(5, 4)
            AS weekend_ratio,
        ((20000 * sum(unique_users) + sum(order_count)) // (2 * sum(order_count)) * 0.0001)::DECIMAL(5, 4)
            AS user_penetration,
        max(stat_time) AS create_time
    FROM summaries GROUP BY design, stat_date, city_level),
lake_growth AS (
    SELECT *, (sign(gain) * ((20000 * abs(gain) + base) // (2 * base)) * 0.0001)::DECIMAL(18, 4) AS growth_rate,
        CASE WHEN 10 * gain > base THEN '高增长' WHEN 20 * gain > base THEN '中增长' WHEN gain > 0 THEN '低增长'
            ELSE '负增长' END AS growth_level
    FROM (
        SELECT m.*, p.metric_date AS previous_date, (p.total_revenue * 100)::HUGEINT AS base,
            ((m.total_revenue - p.total_revenue) * 100)::HUGEINT AS gain
        FROM metrics m
        LEFT JOIN metrics p ON p.design = m.design AND p.city_level = m.city_level AND p.metric_date < m.metric_date
        WHERE m.design = 'lake'
        QUALIFY row_number() OVER (PARTITION BY m.city_level, m.metric_date ORDER BY p.metric_date DESC) = 1)),

-- The valid orders at the close of each date on which something changed.
change_dates AS (SELECT DISTINCT change_time::DATE AS day FROM order_changes),
closing_orders AS (
    SELECT * FROM change_dates JOIN order_versions ON seq = 0 OR change_time::DATE <= day
    QUALIFY seq = max(seq) OVER (PARTITION BY day, order_id) AND op <> 'd' AND total_amount > 0),

latencies AS (
    SELECT *, epoch_us(processed_time) - epoch_us(order_time) AS micros,
        CASE WHEN micros > 0 AND micros < 3600000000 THEN micros END AS measured,
        (sign(micros) * ((abs(micros) + 5000) // 10000) * 0.01)::DECIMAL(18, 2) AS latency_seconds
    FROM serving_orders),
latency_summary AS (
    SELECT count(*) AS total_orders, count(measured) AS measured_orders,
        ((sum(measured) + 5000 * count(measured)) // nullif(10000 * count(measured), 0) * 0.01)::DECIMAL(18, 2)
            AS avg_latency_seconds
    FROM latencies)
